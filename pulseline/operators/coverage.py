"""Which time ranges the saved searches cover, and which must be searched again.

One search may hold nearly all pages. So its windows are ordered day by day, and
the days are stitched over a table with one row for each day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseline.functions.timeparts import MICROS_PER_DAY

MICROS_PER_MINUTE = 60_000_000
BY_DAY = ["search_query", "_day"]


def _with_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_day", F.floor(F.col("_at") / F.lit(MICROS_PER_DAY)))


def uncovered(starts: DataFrame, spans: DataFrame, length: int) -> DataFrame:
    """The ranges of each search's span that no window covers: ``search_query``,
    ``_from`` and ``_to``. Windows begin at ``_at`` and last ``length``.

    A window leaves a range before it if the one before ended earlier. The end of
    the span stands in for a last window."""
    edges = starts.union(spans.select("search_query", F.col("_hi").alias("_at")))
    days = _with_day(edges)
    last = days.groupBy(*BY_DAY).agg(F.max("_at").alias("_last"))
    earlier = last.select(*BY_DAY, F.lag("_last").over(Window.partitionBy("search_query").orderBy("_day")).alias("_earlier"))
    same_day = F.lag("_at").over(Window.partitionBy(*BY_DAY).orderBy("_at"))
    placed = days.withColumn("_same", same_day).join(earlier, BY_DAY).join(spans, "search_query")
    start = F.coalesce(F.coalesce("_same", "_earlier") + length, F.col("_lo"))
    return placed.select("search_query", start.alias("_from"), F.col("_at").alias("_to")).where("_from < _to")


def counted_before(events: DataFrame, points: DataFrame) -> DataFrame:
    """``points`` (``search_query``, ``_at`` and others) with ``_n``, the number of the
    search's events before that instant. ``events`` has ``_n`` for each ``_at``."""
    others = [c for c in points.columns if c not in ("search_query", "_at")]
    both = _with_day(events.unionByName(points.withColumn("_n", F.lit(0).cast("long")), allowMissingColumns=True))
    earlier = Window.partitionBy("search_query").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy(*BY_DAY).agg(F.sum("_n").alias("_n")).select(*BY_DAY, F.sum("_n").over(earlier).alias("_earlier"))
    same_day = Window.partitionBy(*BY_DAY).orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.col("_same"), F.lit(0)) + F.coalesce(F.col("_earlier"), F.lit(0))
    found = both.withColumn("_same", F.sum("_n").over(same_day)).join(days, BY_DAY)
    return found.where(F.col(others[0]).isNotNull()).select("search_query", "_at", *others, total.alias("_n"))


def search_backfill_ranges(pages: DataFrame, length_minutes=10, lag_minutes=1, cap=20) -> DataFrame:
    """Per search (its text in lower case), each longest time range within its span
    that no complete search covered, with the number of capped ones that share time
    with it.

    A page covers the ``length_minutes`` that end ``lag_minutes`` before it was
    fetched. It is capped, and covers nothing, if it holds ``cap`` posts or more,
    since the search may have found more. Pages without query or time are left out."""
    length = length_minutes * MICROS_PER_MINUTE
    at = F.unix_micros("fetched_at") - (length_minutes + lag_minutes) * MICROS_PER_MINUTE
    capped = F.coalesce(F.size("data") >= cap, F.lit(False))
    windows = pages.where("query is not null and fetched_at is not null").select(F.lower("query").alias("search_query"), at.alias("_at"), capped.alias("_capped"))
    windows = windows.groupBy("search_query", "_at").agg(F.count_if("_capped").alias("_n"), F.count_if(~F.col("_capped")).alias("_complete"))
    spans = windows.groupBy("search_query").agg(F.min("_at").alias("_lo"), (F.max("_at") + length).alias("_hi"))
    ranges = uncovered(windows.where("_complete > 0").select("search_query", "_at"), spans, length)

    # A capped window meets a range if it starts before the range ends, but not so
    # early that it has ended when the range starts.
    ends = F.explode(F.array(F.struct(F.col("_to").alias("at"), F.lit(1).alias("sign")), F.struct((F.col("_from") - length + 1).alias("at"), F.lit(-1).alias("sign"))))
    points = ranges.select("search_query", "_from", "_to", ends.alias("_end")).select("search_query", F.col("_end.at").alias("_at"), "_from", "_to", F.col("_end.sign").alias("_sign"))
    counted = counted_before(windows.where("_n > 0").select("search_query", "_at", "_n"), points)
    return counted.groupBy("search_query", "_from", "_to").agg(F.sum(F.col("_sign") * F.col("_n")).alias("capped_pages")).select(
        "search_query",
        F.timestamp_micros("_from").alias("range_start"),
        F.timestamp_micros("_to").alias("range_end"),
        "capped_pages",
    )
