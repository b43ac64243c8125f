"""Physical plans: no cartesian products or nested-loop joins anywhere, no
Python evaluation except the one Unicode normalisation step, and filters and
column pruning reaching the Parquet scan."""

import inspect

from pulseline import jobs
from pulseline.functions import metrics_by_name
from pulseline.sources.wire import split_concatenated_json

PYTHON_ALLOWED = {"normalized_text_duplicates", "near_duplicate_post_clusters"}
# Jobs that run iterations or train models while building their result.
EAGER = {"mention_graph_pagerank", "mention_graph_components", "near_duplicate_post_clusters",
         "topic_clusters", "hourly_engagement_forecast", "job_alert_text_classifier"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_cartesian_or_python(spark, data_root):
    d = f"{data_root}/sf0.001"
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__ or name in EAGER:
            continue
        plan = _plan(fn(spark, d))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        if name not in PYTHON_ALLOWED:
            assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_lines_are_cut_once(spark):
    # Made-up lines: two records, none, and no text.
    lines = spark.createDataFrame([(1, '{"a": 1} {"b": 2}'), (2, ""), (3, None)], "line_id long, value string")
    records, _ = split_concatenated_json(lines)
    assert _plan(records).count(r"\G") == 1
    assert sorted(tuple(r) for r in records.collect()) == [(1, 0, '{"a": 1}'), (1, 1, '{"b": 2}')]


def test_counters_share_one_parse(spark):
    counters = spark.createDataFrame([("{}",)], "m string").select(*metrics_by_name("m"))
    shared = spark._jvm.org.apache.spark.sql.catalyst.expressions.EquivalentExpressions(False)
    columns = counters._jdf.queryExecution().optimizedPlan().expressions()
    for i in range(columns.size()):
        shared.addExprTree(columns.apply(i), getattr(shared, "addExprTree$default$2")())
    once = shared.getCommonSubexpressions()
    assert any("parseJson" in once.apply(i).toString().split("(")[1] for i in range(once.size()))


def test_pushdown_and_pruning(spark, data_root):
    d = f"{data_root}/sf0.001"
    plan = _plan(jobs.fact_engagement_hourly(spark, d))
    assert "PushedFilters: [IsNotNull(tweet_type), IsNotNull(tweet_id)]" in plan
    assert "ReadSchema: struct<tweet_id:string,tweet_text:string,retweet_count:int,like_count:int>" in plan
    assert plan.count("FileScan parquet") == 2
    plan = _plan(jobs.dim_text(spark, d))
    assert "ReadSchema: struct<tweet_id:string,tweet_text:string,year:int,month:int,day:int,hour:int>" in plan
