"""Upserting a capture into the one-row-per-post state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseline.operators.landing import greatest_per_key
from pulseline.schemas import COUNTERS, LANDING_COLUMNS


def merge_capture(state: DataFrame, capture: DataFrame) -> DataFrame:
    """Rows of ``state`` (one per tweet_id) with ``capture`` applied: a captured
    post replaces its state row whole ('updated') or is added ('inserted');
    other posts keep their row ('kept'). Repeats inside the capture keep their
    greatest row. Applying the same capture twice changes only actions."""
    cap = greatest_per_key(capture.select(*LANDING_COLUMNS), "tweet_id", COUNTERS)
    kept = state.join(cap.select("tweet_id"), "tweet_id", "left_anti").withColumn("action", F.lit("kept"))
    seen = state.select("tweet_id", F.lit(True).alias("_seen"))
    applied = cap.join(seen, "tweet_id", "left").select(
        *LANDING_COLUMNS,
        F.when(F.col("_seen"), F.lit("updated")).otherwise(F.lit("inserted")).alias("action"),
    )
    return kept.select(*LANDING_COLUMNS, "action").unionByName(applied)
