"""Write jobs and streams: what they write, read back, equals the batch answer;
restarts and replays change nothing."""

import collections
import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pulseline import jobs
from pulseline.operators.dimensions import counters_as_int
from pulseline.operators.facts import ENGAGEMENT_GROUP
from pulseline.operators.landing import latest_capture_per_post
from pulseline.plans import runs
from pulseline.sources import read_table
from pulseline.streaming import jobs as streams
from pulseline.streaming.cycle import RefreshStepFailed, scheduled_refresh_cycle
from pulseline.streaming.refresh import create_refresh_tables, incremental_fact_refresh, landing_stream, refresh_batch
from tests.compare import counting, rows_of

SCALE = "sf0.001"


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/{SCALE}"


def fresh(scratch, label):
    path = f"{scratch}/{label}-{uuid.uuid4().hex[:8]}"
    os.makedirs(path)
    return path


def same(a, b):
    assert rows_of(tuple(r) for r in a.collect()) == rows_of(tuple(r) for r in b.collect())


def split_files(src, dest, parts):
    """Write a table's rows into ``parts`` files, in order, under ``dest``."""
    t = pq.read_table(src)
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), f"{dest}/part-{i:03d}.parquet")


def test_archive_append_keeps_both_writes(spark, tables, scratch):
    out = fresh(scratch, "archive")
    back = runs.append_partitioned_archive(spark, tables, out)
    same(back, read_table(spark, tables, "landing_archive"))
    assert any(d.startswith("year=") for d in os.listdir(out))


def test_compaction_keeps_every_distinct_row(spark, data_root, monkeypatch):
    from pulseline.plans import archive

    source = read_table(spark, f"{data_root}/odd", "landing_archive")
    db = f"archive_{uuid.uuid4().hex[:8]}"
    back = runs.compact_hourly_archive(spark, f"{data_root}/odd", db)
    same(back, source.distinct())
    assert back.schema.simpleString() == source.schema.simpleString()
    files = collections.Counter(os.path.dirname(f) for f in back.inputFiles())
    assert max(files.values()) == 1 and len(files) > 1
    before = spark.table(archive.current_version(spark, f"`{db}`.`archive`"))
    assert before.count() == back.count()

    insert = archive.wh.insert_dynamic_partitions

    def stopped(rows, table):
        insert(rows.limit(10), table)
        raise RuntimeError("stopped")

    view = f"`{db}`.`archive`"
    monkeypatch.setattr(archive.wh, "insert_dynamic_partitions", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        archive.compact_archive(spark, db, view)
    same(spark.table(view), source.distinct())
    monkeypatch.setattr(archive.wh, "insert_dynamic_partitions", insert)
    archive.compact_archive(spark, db, view)
    same(spark.table(view), source.distinct())


def test_landing_table_overwrite(spark, tables):
    back = runs.overwrite_landing_table(spark, tables)
    archive = read_table(spark, tables, "landing_archive")
    text = archive.select(*[F.col(c).cast("string").alias(c) if c.endswith("_count") else F.col(c) for c in archive.columns])
    same(back, text)


def test_dimension_load_report(spark, tables):
    from pulseline.operators.dimensions import dim_metrics

    report = runs.load_hourly_dimensions(spark, tables)
    rows = collections.Counter()
    nulls = collections.Counter()
    for r in dim_metrics(read_table(spark, tables, "landing_capture")).collect():
        key = (r.year, r.month, r.day, r.hour)
        rows[key] += 1
        nulls[key] += None in (r.retweet_count, r.reply_count, r.like_count, r.quote_count)
    got = {(r.table_name, r.year, r.month, r.day, r.hour): (r.rows, r.null_counters) for r in report.collect()}
    expected = {}
    for name in ["tweet_text_raw", "author_raw", "tweet_properties_raw", "metrics_raw"]:
        for k, n in rows.items():
            expected[(name, *k)] = (n, nulls[k] if name == "metrics_raw" else 0)
    assert got == expected
    assert sum(rows.values()) == pq.read_metadata(f"{tables}/landing_capture.parquet").num_rows


def test_build_facts_equals_hourly_fact(spark, tables):
    built = runs.build_engagement_facts(spark, tables)
    same(built.select(*ENGAGEMENT_GROUP, "like_count", "retweet_count"), jobs.fact_engagement_hourly(spark, tables))


def test_quarantine(spark, data_root):
    d = f"{data_root}/odd"
    rows = pq.read_table(f"{d}/landing_capture.parquet").to_pylist()
    import re

    ok = re.compile(r"^[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*$")
    want = set()
    for i, r in enumerate(rows):
        for c in ["retweet_count", "reply_count", "like_count", "quote_count"]:
            v = r[c]
            if v is not None and (not ok.match(v) or not -(2**31) <= int(v.strip()) < 2**31):
                want.add((i + 1, r["tweet_id"], c, v))
    got = {tuple(r) for r in runs.capture_counter_quarantine(spark, d).collect()}
    assert got == want


def test_merge_capture(spark, tables):
    merged = runs.merge_capture_into_latest(spark, tables)
    state = {r.tweet_id: r for r in jobs.latest_capture_per_post(spark, tables).collect()}
    cap = latest_capture_per_post(counters_as_int(read_table(spark, tables, "landing_capture")))
    cap = {r.tweet_id: r for r in cap.collect()}
    got = {r.tweet_id: r for r in merged.collect()}
    assert set(got) == set(state) | set(cap)
    for t, r in got.items():
        if t in cap:
            assert tuple(r)[:-1] == tuple(cap[t]) and r.action == ("updated" if t in state else "inserted")
        else:
            assert tuple(r)[:-1] == tuple(state[t]) and r.action == "kept"


@pytest.fixture(scope="module")
def wire_parts(tables, scratch):
    """wire_lines split into three files, plus a folder holding only the first."""
    full = fresh(scratch, "wire-full")
    split_files(f"{tables}/wire_lines.parquet", full, 3)
    return full


def _partial_then_full(scratch, wire_parts):
    first = fresh(scratch, "wire-src")
    names = sorted(os.listdir(wire_parts))
    os.link(f"{wire_parts}/{names[0]}", f"{first}/{names[0]}")
    return first, [f"{wire_parts}/{n}" for n in names[1:]]


def _add(files, folder):
    for f in files:
        os.link(f, f"{folder}/{os.path.basename(f)}")


def test_stream_lines_restart(spark, tables, scratch, wire_parts):
    src, rest = _partial_then_full(scratch, wire_parts)
    ck = fresh(scratch, "ck")
    table = f"lines_{uuid.uuid4().hex[:8]}"
    streams.stream_lines_to_table(spark, src, table, ck)
    _add(rest, src)
    out = streams.stream_lines_to_table(spark, src, table, ck)
    same(out, read_table(spark, tables, "wire_lines"))


def test_ingest_wire_stream_restart_equals_batch(spark, tables, scratch, wire_parts):
    from pulseline.operators.landing import landing_from_wire
    from pulseline.operators.wire_reports import wire_records

    src, rest = _partial_then_full(scratch, wire_parts)
    root = fresh(scratch, "ingest")
    table = f"landing_{uuid.uuid4().hex[:8]}"
    streams.ingest_wire_stream(spark, src, root, table, max_files_per_trigger=1)
    _add(rest, src)
    out = streams.ingest_wire_stream(spark, src, root, table, max_files_per_trigger=1)
    parsed, _, _ = wire_records(read_table(spark, tables, "wire_lines"))
    same(out, landing_from_wire(parsed))


def test_stream_states_equal_batch(spark, tables, scratch, wire_parts):
    from pulseline.operators.landing import landing_from_wire
    from pulseline.operators.wire_reports import wire_records

    parsed, _, _ = wire_records(read_table(spark, tables, "wire_lines"))
    src, rest = _partial_then_full(scratch, wire_parts)
    roots = {k: fresh(scratch, k) for k in ("dedup", "state", "late")}
    dedup_table = f"dedup_{uuid.uuid4().hex[:8]}"
    streams.streaming_dedup_posts(spark, src, roots["dedup"], dedup_table, max_files_per_trigger=1)
    state_table = f"state_{uuid.uuid4().hex[:8]}"
    streams.streaming_latest_post_state(spark, src, roots["state"], state_table, max_files_per_trigger=1)
    streams.streaming_hourly_engagement_late_cutoff(spark, src, roots["late"], max_files_per_trigger=1)
    _add(rest, src)
    dedup = streams.streaming_dedup_posts(spark, src, roots["dedup"], dedup_table, max_files_per_trigger=1)
    same(dedup, jobs.streaming_dedup_posts_batch(spark, tables))
    state = streams.streaming_latest_post_state(spark, src, roots["state"], state_table, max_files_per_trigger=1)
    same(state, latest_capture_per_post(landing_from_wire(parsed)))
    late = streams.streaming_hourly_engagement_late_cutoff(spark, src, roots["late"], max_files_per_trigger=1)
    from pulseline.functions import metrics_by_name, parse_instant
    from pulseline.functions.timeparts import hour_start

    t = parsed.select(hour_start(parse_instant(F.col("created_at"))).alias("h"), "received_at", metrics_by_name("public_metrics")[2])
    t = t.where(F.col("h").isNotNull())
    on = F.col("received_at") < F.col("h") + F.expr("INTERVAL 3 HOURS")
    want = t.groupBy("h").agg(F.count_if(on).alias("records"), F.sum(F.when(on, F.col("like_count"))).alias("likes"), F.count_if(~on).alias("late_dropped"))
    same(late, want)


def test_incremental_refresh_equals_batch_and_replay(spark, tables, scratch):
    src = fresh(scratch, "landed")
    split_files(f"{tables}/landing_archive.parquet", src, 3)
    cap = fresh(scratch, "captured")
    split_files(f"{tables}/landing_capture.parquet", cap, 2)
    db = f"refresh_{uuid.uuid4().hex[:8]}"
    root = fresh(scratch, "refresh")
    out = incremental_fact_refresh(spark, landing_stream(spark, src, cap, max_files_per_trigger=1), db, root)
    posts = latest_capture_per_post(
        read_table(spark, tables, "landing_archive").unionByName(counters_as_int(read_table(spark, tables, "landing_capture")))
    )
    alerts = posts.where((F.lower("tweet_type") == "job alert") & F.col("tweet_text").isNotNull())
    want = alerts.groupBy(*ENGAGEMENT_GROUP).agg(F.sum("like_count").alias("like_count"), F.sum("retweet_count").alias("retweet_count"))
    same(out, want)
    before = {n: rows_of(tuple(r) for r in spark.table(f"{db}.{n}").collect()) for n in ["posts_latest", "tweet_location_processed", "metrics_raw"]}
    refresh_batch(read_table(spark, tables, "landing_capture").transform(counters_as_int), 999, db, root)
    refresh_batch(read_table(spark, tables, "landing_capture").transform(counters_as_int), 999, db, root)
    for n, rows in before.items():
        assert rows_of(tuple(r) for r in spark.table(f"{db}.{n}").collect()) == rows, n


def test_refresh_cycle_and_failure(spark, tables, scratch):
    root = fresh(scratch, "cycle")
    ids = uuid.uuid4().hex[:8]
    out = scheduled_refresh_cycle(spark, f"{tables}/wire_lines.parquet*", root, f"l_{ids}", f"d_{ids}", f"p_{ids}")
    from pulseline.operators import facts
    from pulseline.operators.dimensions import dim_author, dim_metrics, dim_properties

    landed = spark.table(f"l_{ids}.landing_table")
    same(out, facts.fact_location_hourly(dim_author(landed), dim_properties(landed), dim_metrics(landed)))
    names = [f"l_{ids}.landing_table", f"d_{ids}.metrics_raw", f"p_{ids}.tweet_location_processed"]
    before = [rows_of(tuple(r) for r in spark.table(n).collect()) for n in names]
    scheduled_refresh_cycle(spark, f"{tables}/wire_lines.parquet*", root, f"l_{ids}", f"d_{ids}", f"p_{ids}")
    assert [rows_of(tuple(r) for r in spark.table(n).collect()) for n in names] == before
    with pytest.raises(RefreshStepFailed) as err:
        scheduled_refresh_cycle(spark, f"{scratch}/no-such-input-*", fresh(scratch, "cycle"), f"l2_{ids}", f"d2_{ids}", f"p2_{ids}")
    assert err.value.step == "ingest_wire_stream" and err.value.completed == ["create_warehouse_tables"]


def test_classifier_agrees_with_rules(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    scored = jobs.job_alert_text_classifier(spark, d, model_dir=fresh(scratch, "model") + "/m")
    # Repeated input lines are exact copies, so one rule label per (line, position).
    rules = jobs.classify_tweet_type(spark, d).dropDuplicates(["line_id", "position"])
    joined = scored.join(rules, ["line_id", "position", "tweet_id"])
    total = scored.count()
    assert total == joined.count()
    assert total == jobs.parse_json_records(spark, d).where(F.col("tweet_text").isNotNull()).count()
    agree = joined.where((F.col("tweet_type") == "Job Alert") == F.col("is_job_alert")).count()
    assert agree >= 0.95 * total
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_refresh_moves_post_between_hours(spark, scratch):
    from pulseline.plans import warehouse as wh
    from pulseline.schemas import LANDING

    # Made-up landed rows: post 1 is first seen in hour 10, then re-captured
    # with higher counters in hour 11; post 2 first has an unreadable time
    # (NULL hour) and then a readable one.
    def row(tid, rt, created, y, m, d, h):
        return (tid, "hiring now", created, "Cairo", "en", "A", "false", rt, 0, rt, 0, "Job Alert", "Other", y, m, d, h)

    first = [row("1", 1, "2025-06-02T10:05:00Z", 2025, 6, 2, 10), row("2", 1, "junk", None, None, None, None)]
    second = [row("1", 5, "2025-06-02T11:05:00Z", 2025, 6, 2, 11), row("2", 3, "2025-06-02T12:00:00Z", 2025, 6, 2, 12)]
    db = f"moves_{uuid.uuid4().hex[:8]}"
    root = fresh(scratch, "moves")
    wh.create_database(spark, db, f"{root}/tables")
    create_refresh_tables(spark, db)
    refresh_batch(spark.createDataFrame(first, LANDING), 0, db, root)
    refresh_batch(spark.createDataFrame(second, LANDING), 1, db, root)
    hours = sorted((r.hour, r.like_count) for r in spark.table(f"{db}.tweet_engagement_hour_processed").collect())
    assert hours == [(11, 5), (12, 3)]
    posts = sorted((r.tweet_id, r.hour) for r in spark.table(f"{db}.posts_latest").collect())
    assert posts == [("1", 11), ("2", 12)]
    parts = {r.partition for r in spark.sql(f"SHOW PARTITIONS {db}.metrics_raw").collect()}
    assert all("hour=10" not in p and "__HIVE_DEFAULT_PARTITION__" not in p for p in parts)


def test_refresh_cycle_in_two_runs_equals_one(spark, scratch, wire_parts, monkeypatch):
    from pulseline.streaming import cycle

    src, rest = _partial_then_full(scratch, wire_parts)
    ids = uuid.uuid4().hex[:8]
    root = fresh(scratch, "cycle")
    scheduled_refresh_cycle(spark, src, root, f"la_{ids}", f"da_{ids}", f"pa_{ids}")
    _add(rest, src)
    # The second run first fails after it has rewritten two of the dimensions.
    whole = dict(cycle.DIMENSION_BUILDERS)
    monkeypatch.setattr(cycle, "DIMENSION_BUILDERS", dict(list(whole.items())[:2]) | {"no_such_table": next(iter(whole.values()))})
    with pytest.raises(RefreshStepFailed):
        scheduled_refresh_cycle(spark, src, root, f"la_{ids}", f"da_{ids}", f"pa_{ids}")
    monkeypatch.setattr(cycle, "DIMENSION_BUILDERS", whole)
    twice = scheduled_refresh_cycle(spark, src, root, f"la_{ids}", f"da_{ids}", f"pa_{ids}")
    once = scheduled_refresh_cycle(spark, src, fresh(scratch, "cycle"), f"lb_{ids}", f"db_{ids}", f"pb_{ids}")
    same(twice, once)
    for name in whole:
        same(spark.table(f"da_{ids}.{name}"), spark.table(f"db_{ids}.{name}"))


@pytest.mark.parametrize("stops_at", ["posts_latest", "metrics_raw", "tweet_location_processed", "post_hours"])
def test_refresh_stopped_halfway_and_replayed(spark, scratch, monkeypatch, stops_at):
    from pulseline.plans import warehouse as wh
    from pulseline.schemas import LANDING
    from pulseline.streaming import refresh

    # A made-up post that moves from hour 10 to hour 11.
    def row(likes, hour):
        return ("1", "hiring now", f"2025-06-02T{hour}:05:00Z", "Cairo", "en", "A", "false", likes, 0, likes, 0, "Job Alert", "Other", 2025, 6, 2, hour)

    db, root = f"halfway_{uuid.uuid4().hex[:8]}", fresh(scratch, "halfway")
    wh.create_database(spark, db, f"{root}/tables")
    create_refresh_tables(spark, db)
    refresh_batch(spark.createDataFrame([row(1, 10)], LANDING), 0, db, root)
    replace, write = refresh.replace_hours, refresh.add_places

    def stop_after(action, name_at):
        def run(*args, **kwargs):
            action(*args, **kwargs)
            if stops_at in args[name_at]:
                raise RuntimeError("stopped")

        return run

    monkeypatch.setattr(refresh, "replace_hours", stop_after(replace, 1))
    monkeypatch.setattr(refresh, "add_places", stop_after(write, 1))
    moved = spark.createDataFrame([row(5, 11)], LANDING)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh_batch(moved, 1, db, root)
    monkeypatch.setattr(refresh, "replace_hours", replace)
    monkeypatch.setattr(refresh, "add_places", write)
    refresh_batch(moved, 1, db, root)
    for table in ["posts_latest", "metrics_raw", "tweet_engagement_hour_processed", "tweet_location_processed"]:
        assert [r.hour for r in spark.table(f"{db}.{table}").collect()] == [11], table


def test_refresh_stopped_while_it_replaces_an_hour(spark, scratch, monkeypatch):
    """The hour's old files are gone and the new ones not there yet: no post is lost."""
    from pulseline.plans import warehouse as wh
    from pulseline.schemas import LANDING
    from pulseline.streaming import refresh

    # Made-up posts of one hour; only the second one comes again.
    def row(post, likes):
        return (post, "hiring now", "2025-06-02T10:05:00Z", "Cairo", "en", "A", "false", likes, 0, likes, 0, "Job Alert", "Other", 2025, 6, 2, 10)

    db, root = f"replacing_{uuid.uuid4().hex[:8]}", fresh(scratch, "replacing")
    wh.create_database(spark, db, f"{root}/tables")
    create_refresh_tables(spark, db)
    refresh_batch(spark.createDataFrame([row("1", 1), row("2", 1)], LANDING), 0, db, root)
    replace = refresh.replace_hours

    def stopped(spark, table, rows, hours):
        replace(spark, table, rows.limit(0), hours)
        raise RuntimeError("stopped")

    again = spark.createDataFrame([row("2", 5)], LANDING)
    for _ in range(2):
        monkeypatch.setattr(refresh, "replace_hours", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh_batch(again, 1, db, root)
        assert spark.table(f"{db}.posts_latest").count() == 0
    monkeypatch.setattr(refresh, "replace_hours", replace)
    refresh_batch(again, 1, db, root)
    assert sorted((r.tweet_id, r.like_count) for r in spark.table(f"{db}.posts_latest").collect()) == [("1", 1), ("2", 5)]
    assert spark.table(f"{db}.tweet_engagement_hour_processed").agg(F.sum("like_count")).first()[0] == 6


def test_places_of_keys_over_merged_batches(spark, scratch, monkeypatch):
    from pulseline.streaming import places

    monkeypatch.setattr(places, "GROUP", 2)
    index, told = fresh(scratch, "places"), collections.defaultdict(set)
    assert places.hours_of(spark.createDataFrame([("1",)], "id string"), index, "id") == []
    for batch in range(11):
        rows = [(str(batch * k % 7), 2025, 6, 2, batch) for k in (1, 3)]
        places.add_places(spark.createDataFrame(rows, "id string, year int, month int, day int, hour int"), index, "id", batch)
        for r in rows:
            told[r[0]].add(r[4])
    # Eight batches in one folder, two in another, and the last one.
    assert sorted(level for level, _ in places.complete(spark, index, places.LEVELS + 1)) == [0, 1, 3]
    assert places.holds(spark, index, 10) and places.holds(spark, index, 0) and not places.holds(spark, index, 11)
    for key in [*told, "none"]:
        got = places.hours_of(spark.createDataFrame([(key,)], "id string"), index, "id")
        assert {r.hour for r in got} == told.get(key, set())


def test_text_lines_land_like_parquet_lines(spark, tables, scratch):
    lines = read_table(spark, tables, "wire_lines").where(~F.col("value").contains("\n"))
    text, parquet = fresh(scratch, "lines") + "/text", fresh(scratch, "lines") + "/parquet"
    lines.select("value").write.text(text)
    lines.write.parquet(parquet)
    ids = uuid.uuid4().hex[:8]
    same(
        streams.ingest_text_lines(spark, text, fresh(scratch, "ingest"), f"text_{ids}"),
        streams.ingest_wire_stream(spark, parquet, fresh(scratch, "ingest"), f"parquet_{ids}"),
    )


def test_text_line_stream(spark, scratch):
    from pulseline.sources import stream_text_lines
    from pulseline.sources.wire import split_concatenated_json

    folder = fresh(scratch, "text-lines")
    # Made-up wire text written as two files of lines.
    with open(f"{folder}/a.txt", "w") as f:
        f.write('{"tweet_id": "1"}{"tweet_id": "2"}\n{"tweet_id": "3"}\n')
    with open(f"{folder}/b.txt", "w") as f:
        f.write('{"tweet_id": "4"} tail\n')
    name = f"lines_{uuid.uuid4().hex[:8]}"
    lines = stream_text_lines(spark, folder).withColumn("line_id", F.xxhash64("source_file", "value"))
    records, _ = split_concatenated_json(lines)
    q = records.writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
    q.awaitTermination()
    assert sorted(r.record for r in spark.table(name).collect()) == [f'{{"tweet_id": "{i}"}}' for i in "1234"]


def test_keys_of_a_large_batch_are_written_by_several_tasks(spark, scratch):
    from pulseline.streaming import places

    index, setting = fresh(scratch, "places"), "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # so that few rows are spread out like many
    try:
        places.add_places(spark.range(1000).selectExpr("id", "2025 AS year", "6 AS month", "2 AS day", "10 AS hour"), index, "id", 0)
    finally:
        spark.conf.set(setting, "true")
    written = spark.read.parquet(f"{places.folder(index, 0, 0)}/{places.ROWS}")
    assert written.count() == 1000 and len(written.inputFiles()) > 1


def test_writes_of_a_batch_are_adaptive(spark):
    from pulseline.streaming.refresh import with_dynamic_overwrite

    setting, seen = "spark.sql.adaptive.enabled", []
    spark.conf.set(setting, "false")  # as a stream does
    try:
        with_dynamic_overwrite(spark, lambda: seen.append(spark.conf.get(setting)))
        assert seen == ["true"] and spark.conf.get(setting) == "false"
    finally:
        spark.conf.set(setting, "true")


def test_upsert_reads_its_batch_once(spark, scratch):
    from pulseline.schemas import LANDING
    from pulseline.streaming.refresh import apply_to_posts, create_posts_table, with_dynamic_overwrite

    # Made-up posts.
    rows = [(str(i), "hiring now", "2025-06-02T10:05:00Z", "Cairo", "en", "A", "false", i, 0, i, 0, "Job Alert", "Other", 2025, 6, 2, i % 3) for i in range(30)]
    read, times = counting(spark)
    batch = spark.createDataFrame(rows, LANDING).withColumn("tweet_text", read("tweet_text"))
    table = f"posts_{uuid.uuid4().hex[:8]}"
    create_posts_table(spark, table)
    with_dynamic_overwrite(spark, lambda: apply_to_posts(batch, 0, table, fresh(scratch, "hours")))
    assert spark.table(table).count() == 30 and times.value == 30


def test_ingest_cuts_each_line_once(spark, tables, scratch, monkeypatch):
    cut = streams.cut_lines
    read, times = counting(spark)
    monkeypatch.setattr(streams, "cut_lines", lambda *a, **k: cut(*a, **k).withColumn("leftover", read("leftover")))
    streams.ingest_wire_stream(spark, f"{tables}/wire_lines.parquet*", fresh(scratch, "once"), f"once_{uuid.uuid4().hex[:8]}")
    assert times.value == read_table(spark, tables, "wire_lines").count()


def test_dimension_load_reads_archived_rows_once_per_dimension(spark, scratch, monkeypatch):
    from pulseline.plans import warehouse as wh
    from pulseline.schemas import DIMENSIONS, HOUR_KEY, LANDING
    from pulseline.streaming import cycle
    from pulseline.streaming.sinks import write_batch

    # Made-up posts of two hours, some without a time or an id, one landed twice.
    row = lambda post, *hour: (post, "hiring now", None, "Cairo", "en", "A", "false", 1, 0, 1, 0, "Job Alert", "Other", *hour)
    rows = [row("1", 2025, 6, 2, 10), row("1", 2025, 6, 2, 10), row("2", 2025, 6, 2, 11), row(None, 2025, 6, 2, 11), row("3", None, None, None, None)]
    root, db = fresh(scratch, "load"), f"load_{uuid.uuid4().hex[:8]}"
    write_batch(spark.createDataFrame(rows, LANDING), f"{root}/archive", 0, HOUR_KEY)
    wh.create_database(spark, db, f"{root}/tables")
    wh.create_dimension_tables(spark, db)
    archive, (read, times) = cycle.read_archive, counting(spark, "int")
    monkeypatch.setattr(cycle, "read_archive", lambda *a: archive(*a).withColumn("hour", read("hour")))
    cycle.load_landed_rows(spark, f"{root}/archive", f"{root}/loaded", db)
    assert times.value == len(rows) * len(DIMENSIONS)
    for name in DIMENSIONS:
        got = spark.table(f"{db}.{name}").select("tweet_id", *HOUR_KEY).collect()
        assert collections.Counter(map(tuple, got)) == collections.Counter((r[0], *r[-4:]) for r in rows), name


def test_only_hours_that_posts_left_are_checked_for_rows(spark, scratch, monkeypatch):
    from pulseline.schemas import LANDING
    from pulseline.streaming import refresh

    # Made-up posts; the first one comes again with another hour.
    row = lambda post, likes, hour: (post, "hiring now", None, "Cairo", "en", "A", "false", likes, 0, likes, 0, "Job Alert", "Other", 2025, 6, 2, hour)
    table, index, checked = f"posts_{uuid.uuid4().hex[:8]}", fresh(scratch, "hours"), []
    replace = refresh.replace_hours

    def told(spark, table, rows, hours):
        checked.append([h.hour for h in hours])
        replace(spark, table, rows, hours)

    monkeypatch.setattr(refresh, "replace_hours", told)
    refresh.create_posts_table(spark, table)
    for i, rows in enumerate([[row("1", 1, 10), row("2", 1, None)], [row("1", 5, 12), row("3", 1, 11)]]):
        batch = spark.createDataFrame(rows, LANDING)
        refresh.with_dynamic_overwrite(spark, lambda: refresh.apply_to_posts(batch, i, table, index))
    assert checked == [[], [10]]
    assert {(r.tweet_id, r.hour) for r in spark.table(table).collect()} == {("1", 12), ("2", None), ("3", 11)}


def test_page_ingest_reads_pages_once_for_table_and_archive(spark, scratch):
    from pulseline.plans import warehouse as wh
    from pulseline.schemas import SEARCH_PAGE

    # Made-up pages: posts with and without a listed author, an odd one, and none.
    post = lambda id, author, likes: (id, "hiring", "2025-06-02T10:05:00Z", "en", author, None, (-1, None, likes, 0))
    users = ([("a", "A", True)], None)
    data = [[post("1", "a", 2), post("1", "a", 2), post("2", "b", 1)], [post(None, "a", 3_000_000_000), None], None]
    pages = spark.createDataFrame([(i, None, "jobs", d, users) for i, d in enumerate(data)], SEARCH_PAGE)
    read, times = counting(spark, SEARCH_PAGE["data"].dataType)
    root, db = fresh(scratch, "pages"), f"pages_{uuid.uuid4().hex[:8]}"
    landed = runs.ingest_pages(pages.withColumn("data", read("data")), root, db)
    assert times.value == 2 * len(data)  # for posts and for rejects
    same(wh.read_partitioned_parquet(spark, f"{root}/archive"), landed)
    got = sorted((r.tweet_id or "", r.retweet_count, r.reply_count, r.like_count) for r in landed.collect())
    assert got == [("", -1, None, None), ("1", -1, None, 2), ("1", -1, None, 2)]
    assert [r.tweet_id for r in spark.table(f"{db}.page_rejects").collect()] == ["2"]
