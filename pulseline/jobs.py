"""Runnable jobs: each reads the engine's tables from a folder (one
``<name>.parquet`` per table) and returns the job's result as a DataFrame.

These are the entry points a scheduler or notebook calls; the work itself lives
in ``pulseline.operators``, ``pulseline.plans`` and ``pulseline.streaming``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseline.functions import (
    classify_tweet_type as _tweet_type,
    classify_work_location as _work_mode,
    hour_parts,
    location_or_default as _location,
    metrics_by_name,
    metrics_by_position,
    parse_instant,
)
from pulseline.operators import dimensions as dims
from pulseline.operators import coverage, facts, forecast, graph, posts, publicity, reports, tokens, wire_reports
from pulseline.operators.landing import latest_capture_per_post as _latest
from pulseline.sources import read_table

# -- inputs -----------------------------------------------------------------


def _archive(spark, d):
    return read_table(spark, d, "landing_archive")


def _capture(spark, d):
    return read_table(spark, d, "landing_capture")


def _pages(spark, d):
    return read_table(spark, d, "search_pages")


def _lines(spark, d):
    return read_table(spark, d, "wire_lines")


def _posts(spark, d):
    return _latest(_archive(spark, d))


def _parsed(spark, d):
    parsed, _, _ = wire_reports.wire_records(_lines(spark, d), keep=("line_id",))
    return parsed


def _write_rejects(spark, rejects: DataFrame, label: str, out=None) -> str:
    """Rejected input goes to its own Parquet table (a new folder under the
    shared work folder unless ``out`` names one; an existing folder is never
    replaced)."""
    from pulseline.session import fresh_dir

    path = out or fresh_dir(spark, label)
    rejects.write.mode("errorifexists").parquet(path)
    return path


# -- wire records -------------------------------------------------------------


def split_concatenated_json(spark: SparkSession, tables_dir: str, rejects_out=None) -> DataFrame:
    """Records of every wire line; lines with leftover text are written as
    rejects (line_id, leftover)."""
    from pulseline.sources import split_concatenated_json as split

    records, leftovers = split(_lines(spark, tables_dir))
    _write_rejects(spark, leftovers, "split-rejects", rejects_out)
    return records


def parse_json_records(spark: SparkSession, tables_dir: str, rejects_out=None) -> DataFrame:
    """Parsed wire fields; invalid and id-less records are written as rejects
    (line_id, position, record, reason)."""
    parsed, _, bad = wire_reports.wire_records(_lines(spark, tables_dir), keep=("line_id",))
    _write_rejects(spark, bad, "parse-rejects", rejects_out)
    return parsed


def unpack_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select("line_id", "position", "tweet_id", *metrics_by_name("public_metrics"))


def unpack_metrics_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select(
        "line_id", "position", "tweet_id", *metrics_by_position("public_metrics")
    )


def time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select(
        "line_id", "position", "created_at", *hour_parts(parse_instant(F.col("created_at")))
    )


def location_or_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select("line_id", "position", "tweet_id", _location("location").alias("location"))


def classify_tweet_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select(
        "line_id", "position", "tweet_id", _tweet_type("tweet_text").alias("tweet_type")
    )


def classify_work_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select(
        "line_id", "position", "tweet_id", _work_mode("tweet_text").alias("work_location")
    )


def wire_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wire_reports.wire_reject_summary(_lines(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wire_reports.late_arrival_report(_lines(spark, tables_dir))


def sliding_window_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wire_reports.sliding_window_engagement(_lines(spark, tables_dir))


def author_activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wire_reports.author_activity_sessions(_lines(spark, tables_dir))


def publicity_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publicity.publicity_over_time(_lines(spark, tables_dir))


# -- saved search pages -------------------------------------------------------


def search_backfill_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.search_backfill_ranges(_pages(spark, tables_dir))


def flatten_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts.flatten_posts(_pages(spark, tables_dir))


def lookup_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = posts.lookup_place(posts.flatten_posts(_pages(spark, tables_dir), keep_includes=True))
    return p.select("page_id", "position", "tweet_id", "location_name")


def lookup_author(spark: SparkSession, tables_dir: str, rejects_out=None) -> DataFrame:
    """Posts with their author from the same page; posts whose author is not
    listed there are written as rejects (page_id, position, tweet_id, reason)."""
    matched, rejects = posts.lookup_author(posts.flatten_posts(_pages(spark, tables_dir), keep_includes=True))
    _write_rejects(spark, rejects, "author-rejects", rejects_out)
    return matched.select("page_id", "position", "tweet_id", "author_id", "author_name", "author_verified")


def encode_wire_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts.encode_wire_records(_pages(spark, tables_dir))


def filter_topic_language(spark: SparkSession, tables_dir: str, keyword="Data_Engineer", language="en") -> DataFrame:
    p = posts.filter_topic_language(posts.flatten_posts(_pages(spark, tables_dir)), keyword, language)
    return p.select("page_id", "position", "tweet_id", "tweet_text", "created_at", "language")


def filter_recent_window(spark: SparkSession, tables_dir: str, as_of="2025-06-10T12:00:00Z", length_minutes=10, lag_minutes=1) -> DataFrame:
    p = posts.filter_recent_window(posts.flatten_posts(_pages(spark, tables_dir)), as_of, length_minutes, lag_minutes)
    return p.select("page_id", "position", "tweet_id", "created_at")


def latest_posts_top20(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts.latest_posts(posts.flatten_posts(_pages(spark, tables_dir)), 20)


def page_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts.page_reconciliation(_pages(spark, tables_dir))


def author_name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts.author_name_changes(_pages(spark, tables_dir))


def place_engagement_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts.place_engagement_leaderboard(_pages(spark, tables_dir))


# -- dimensions and facts -----------------------------------------------------


def dim_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.dim_text(_capture(spark, tables_dir))


def dim_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.dim_author(_capture(spark, tables_dir))


def dim_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.dim_properties(_capture(spark, tables_dir))


def dim_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.dim_metrics(_capture(spark, tables_dir))


def filter_job_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.filter_job_alerts(dims.dim_properties(_archive(spark, tables_dir)))


def join_properties_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _archive(spark, tables_dir)
    return facts.join_properties_metrics(dims.dim_properties(a), dims.dim_metrics(a))


def fact_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _archive(spark, tables_dir)
    return facts.fact_engagement(dims.dim_properties(a), dims.dim_metrics(a), dims.dim_text(a))


def join_author_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _archive(spark, tables_dir)
    return facts.join_author_location(dims.dim_author(a), dims.dim_properties(a), dims.dim_metrics(a))


def fact_engagement_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.fact_engagement_hourly_from_landing(_archive(spark, tables_dir))


def fact_location_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _archive(spark, tables_dir)
    return facts.fact_location_hourly(dims.dim_author(a), dims.dim_properties(a), dims.dim_metrics(a))


# -- posts of the landing archive -------------------------------------------


def latest_capture_per_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _posts(spark, tables_dir)


def engagement_growth_between_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.engagement_growth_between_captures(_archive(spark, tables_dir))


def duplicate_capture_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_capture_audit(_archive(spark, tables_dir))


def column_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.column_quality_profile(_archive(spark, tables_dir))


def label_drift_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.label_drift_audit(_archive(spark, tables_dir))


def author_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.author_profiles(_archive(spark, tables_dir))


def approx_distinct_authors_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_authors_hourly(_archive(spark, tables_dir))


def daily_engagement_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_engagement_rollup(_posts(spark, tables_dir))


def engagement_cube_location_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.engagement_cube_location_mode(_posts(spark, tables_dir))


def work_mode_pivot_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.work_mode_pivot_by_language(_posts(spark, tables_dir))


def top_posts_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_posts_per_hour(_posts(spark, tables_dir))


def top_authors_by_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_authors_by_engagement(_posts(spark, tables_dir))


def location_daily_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.location_daily_rank(_posts(spark, tables_dir))


def author_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.author_running_totals(_posts(spark, tables_dir))


def hourly_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_moving_average(_posts(spark, tables_dir))


def hour_over_hour_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hour_over_hour_change(_posts(spark, tables_dir))


def hourly_calendar_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_calendar_fill(_posts(spark, tables_dir))


def job_alert_share_by_language_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.job_alert_share_by_language_daily(_posts(spark, tables_dir))


def verified_engagement_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.verified_engagement_comparison(_posts(spark, tables_dir))


def engagement_anomaly_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.engagement_anomaly_hours(_posts(spark, tables_dir))


def sampled_engagement_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sampled_engagement_estimate(_posts(spark, tables_dir))


def approx_like_quantiles_by_work_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_like_quantiles_by_work_mode(_posts(spark, tables_dir))


def approx_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokens.top_hashtags(_posts(spark, tables_dir), 20)


def hashtag_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokens.hashtag_counts_hourly(_posts(spark, tables_dir))


def hashtag_cooccurrence_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokens.hashtag_cooccurrence_pairs(_posts(spark, tables_dir))


def trending_hashtags_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokens.trending_hashtags_daily(_posts(spark, tables_dir))


def hashtag_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokens.hashtag_engagement(_posts(spark, tables_dir))


def mention_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokens.mention_edges(_posts(spark, tables_dir))


def mention_graph_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.pagerank(graph.mention_graph(tokens.mention_edges(_posts(spark, tables_dir))))


def mention_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.connected_components(graph.mention_graph(tokens.mention_edges(_posts(spark, tables_dir))))


def streaming_dedup_posts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First delivery per post over the whole wire table, as one batch."""
    return wire_reports.streaming_dedup_posts(_lines(spark, tables_dir))


# -- similarity and learning ---------------------------------------------------


def normalized_text_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pulseline.operators.similarity import normalized_text_duplicates as dups

    return dups(_posts(spark, tables_dir))


def near_duplicate_post_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pulseline.operators.similarity import near_duplicate_post_clusters as clusters

    return clusters(_posts(spark, tables_dir))


def topic_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pulseline.operators.learning import topic_clusters as topics

    return topics(_posts(spark, tables_dir))


def hourly_engagement_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.hourly_engagement_forecast(_posts(spark, tables_dir))


def hourly_engagement_forecast_backtest(spark: SparkSession, tables_dir: str, test_days=3) -> DataFrame:
    return forecast.hourly_engagement_forecast_backtest(_posts(spark, tables_dir), test_days)


def job_alert_text_classifier(spark: SparkSession, tables_dir: str, model_dir=None) -> DataFrame:
    """Train on landed labels, save the model, score every parsed wire record.
    Without labels there is no model, and no record gets a score."""
    from pulseline.operators import learning
    from pulseline.session import fresh_dir

    training = learning.job_alert_training_rows(_archive(spark, tables_dir))
    if training.isEmpty():
        return spark.createDataFrame([], learning.SCORES)
    model = learning.train_job_alert_classifier(training)
    path = model_dir or fresh_dir(spark, "job-alert-model")
    model.write().save(path)
    from pyspark.ml import PipelineModel

    return learning.score_job_alerts(PipelineModel.load(path), _parsed(spark, tables_dir))
