"""How much publicity the topic had by any point in time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseline.functions import metrics_by_name
from pulseline.functions.timeparts import MICROS_PER_HOUR, hour_index
from pulseline.operators.wire_reports import wire_records


def rises(captures: DataFrame, counters) -> DataFrame:
    """What each hour (``_h``) adds to what was known of each post: 1 in ``posts``
    when the post is first seen, and by how much the greatest value of each
    counter so far went up (from 0, skipping NULLs).

    A post's captures are reduced to one row an hour before they are ordered, so a
    post that is captured without end costs one row for each hour of the span."""
    hourly = captures.groupBy("tweet_id", "_h").agg(*[F.max(c).alias(c) for c in counters])
    order = Window.partitionBy("tweet_id").orderBy("_h")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    known = lambda c, w: F.coalesce(F.max(c).over(w), F.lit(0)).cast("long")
    return hourly.select(
        "_h",
        F.when(F.row_number().over(order) == 1, 1).otherwise(0).alias("posts"),
        *[(known(c, upto) - known(c, before)).alias(c) for c in counters],
    )


def publicity_over_time(lines: DataFrame) -> DataFrame:
    """Posts, likes and retweets known by the end of each hour (``as_of``), from the
    first hour in which a record arrived to the last, hours without any included.

    Each post counts with the greatest counters received so far. Only hourly sums
    are accumulated, never single records. Records without an arrival time are
    left out."""
    parsed, _, _ = wire_records(lines)
    _, _, likes, _ = metrics = metrics_by_name("public_metrics")
    captures = parsed.where("received_at is not null").select("tweet_id", hour_index("received_at").alias("_h"), likes, metrics[0])
    added = rises(captures, ["like_count", "retweet_count"]).groupBy("_h")
    added = added.agg(F.sum("posts").alias("posts"), F.sum("like_count").alias("likes"), F.sum("retweet_count").alias("retweets"))
    # One row for each hour that something arrived in: the span bounds this table.
    order = Window.orderBy("_h")
    total = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = added.select(
        "_h",
        F.coalesce(F.lead("_h").over(order) - 1, F.col("_h")).alias("_last"),
        *[F.sum(c).over(total).alias(c) for c in ("posts", "likes", "retweets")],
    )
    hours = known.select(F.explode(F.sequence("_h", "_last")).alias("_h"), "posts", "likes", "retweets")
    return hours.select(F.timestamp_micros((F.col("_h") + 1) * F.lit(MICROS_PER_HOUR)).alias("as_of"), "posts", "likes", "retweets")
