"""Reports over wire records, with each record's arrival time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseline.functions import classify_tweet_type, metrics_by_name, parse_instant
from pulseline.functions.text import JOB_ALERT
from pulseline.functions.timeparts import MICROS_PER_HOUR, hour_index
from pulseline.sources.wire import (
    REJECT_INVALID,
    REJECT_LEFTOVER,
    REJECT_NO_ID,
    cut_lines,
    has_leftover,
    parse_json_records,
    reject_reasons,
    split_concatenated_json,
)

ARRIVAL = ("line_id", "received_at")


def wire_records(lines: DataFrame, keep=ARRIVAL):
    """Split and parse lines; returns ``(parsed, split_rejects, parse_rejects)``
    with ``keep`` columns and ``position`` on every record."""
    records, leftovers = split_concatenated_json(lines, keep=keep)
    parsed, bad = parse_json_records(records, keep=(*keep, "position"))
    return parsed, leftovers, bad


def wire_reject_summary(lines: DataFrame) -> DataFrame:
    """Rejected wire input by reason, every reason present even when zero."""
    reasons = [REJECT_LEFTOVER, REJECT_INVALID, REJECT_NO_ID]
    cut = cut_lines(lines).withColumn("_why", reject_reasons(F.col("records")))

    def times(reason):
        return F.greatest(F.size(F.filter("_why", lambda why: why == F.lit(reason))), F.lit(0))

    per_line = cut.select(
        "line_id",
        F.coalesce(has_leftover().cast("int"), F.lit(0)).alias(REJECT_LEFTOVER),
        *[times(r).alias(r) for r in reasons[1:]],
    )
    per_line = per_line.groupBy("line_id").agg(*[F.sum(r).alias(r) for r in reasons])
    totals = per_line.agg(*[
        F.struct(
            F.lit(r).alias("reason"),
            F.coalesce(F.sum(r), F.lit(0)).alias("rejects"),
            F.count_if(F.col("line_id").isNotNull() & (F.col(r) > 0)).alias("lines"),
        ).alias(r)
        for r in reasons
    ])
    return totals.select(F.inline(F.array(*reasons)))


def _timed(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("_ts", parse_instant(F.col("created_at"))).where(F.col("_ts").isNotNull())


def _hour_start(ts):
    return F.timestamp_micros(hour_index(ts) * F.lit(MICROS_PER_HOUR))


def late_arrival_report(lines: DataFrame, late_after_hours=1) -> DataFrame:
    """Per post hour: records, records that arrived more than
    ``late_after_hours`` after the post, and the worst delay in whole seconds."""
    parsed, _, _ = wire_records(lines)
    t = _timed(parsed)
    delay = F.unix_micros("received_at") - F.unix_micros("_ts")
    return (
        t.select(_hour_start(F.col("_ts")).alias("hour_start"), delay.alias("_d"))
        .groupBy("hour_start")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("_d") > F.lit(late_after_hours * MICROS_PER_HOUR)).alias("late_records"),
            F.max(F.floor(F.col("_d") / F.lit(1_000_000))).cast("long").alias("max_delay_seconds"),
        )
    )


def sliding_window_engagement(lines: DataFrame, length="60 minutes", slide="10 minutes") -> DataFrame:
    """Records, likes and job alerts per sliding window over post time."""
    parsed, _, _ = wire_records(lines)
    t = _timed(parsed).select(
        "_ts",
        metrics_by_name("public_metrics")[2],
        (classify_tweet_type("tweet_text") == F.lit(JOB_ALERT)).alias("_alert"),
    )
    g = t.groupBy(F.window("_ts", length, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("like_count").alias("likes"),
        F.count_if("_alert").alias("job_alerts"),
    )
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records", "likes", "job_alerts")


def first_deliveries(parsed: DataFrame, *fields) -> DataFrame:
    """Per tweet_id: its first record (by arrival, then line, then position) with
    ``fields`` of that record, and the number of deliveries."""
    first = F.min(F.struct("received_at", "line_id", "position", *fields))
    g = parsed.groupBy("tweet_id").agg(first.alias("_f"), F.count(F.lit(1)).alias("deliveries"))
    return g.select(
        "tweet_id",
        F.col("_f.line_id").alias("line_id"),
        F.col("_f.position").alias("position"),
        F.col("_f.received_at").alias("received_at"),
        *[F.col(f"_f.{f}").alias(f) for f in fields],
        "deliveries",
    )


def streaming_dedup_posts(lines: DataFrame) -> DataFrame:
    parsed, _, _ = wire_records(lines)
    return first_deliveries(parsed)


def sessions(events: DataFrame, key: str, ts: str, gap_minutes=30) -> DataFrame:
    """Maximal runs of a key's events where each comes at most ``gap_minutes``
    after the one before; returns ``key, session_start, session_end, posts``.

    Runs are found within hour buckets first, then neighbouring runs are joined
    over a per-key table that is bounded by the time span rather than the event
    count, so a hot key is never ordered whole in one task."""
    gap = gap_minutes * 60 * 1_000_000
    e = events.select(key, ts).withColumn("_b", hour_index(F.col(ts)))
    w = Window.partitionBy(key, "_b").orderBy(ts)
    prev = F.lag(ts).over(w)
    starts = F.when(prev.isNull() | (F.unix_micros(F.col(ts)) - F.unix_micros(prev) > gap), 1).otherwise(0)
    e = e.withColumn("_new", starts).withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    runs = e.groupBy(key, "_b", "_run").agg(
        F.min(ts).alias("_s"), F.max(ts).alias("_e"), F.count(F.lit(1)).alias("_n")
    )
    w2 = Window.partitionBy(key).orderBy("_s")
    prev_end = F.lag("_e").over(w2)
    joins = F.when(prev_end.isNull() | (F.unix_micros("_s") - F.unix_micros(prev_end) > gap), 1).otherwise(0)
    runs = runs.withColumn("_new", joins).withColumn(
        "_sid", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return runs.groupBy(key, "_sid").agg(
        F.min("_s").alias("session_start"), F.max("_e").alias("session_end"), F.sum("_n").alias("posts")
    ).drop("_sid")


def author_activity_sessions(lines: DataFrame, gap_minutes=30) -> DataFrame:
    """Activity sessions of each author over the first delivery of every post."""
    parsed, _, _ = wire_records(lines)
    first = first_deliveries(parsed, "author_name", "created_at")
    posts = first.where(F.col("author_name").isNotNull()).withColumn("_ts", parse_instant(F.col("created_at")))
    posts = posts.where(F.col("_ts").isNotNull())
    return sessions(posts, "author_name", "_ts", gap_minutes).select(
        "author_name", "session_start", "session_end", F.col("posts").cast("long")
    )
