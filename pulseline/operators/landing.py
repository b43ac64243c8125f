"""Landing rows: the 17-column shape every capture is stored in, and the
reduction of repeated captures to one row per post."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseline.functions import (
    classify_tweet_type,
    classify_work_location,
    hour_parts,
    location_or_default,
    metrics_by_name,
    metrics_by_position,
    parse_instant,
)
from pulseline.schemas import COUNTERS, LANDING_COLUMNS


def enrich(df: DataFrame, text="tweet_text", created_at="created_at", tweet_type_rules=None, tweet_type_default="Other") -> DataFrame:
    """Add tweet_type, work_location and UTC year/month/day/hour to rows that
    already carry text, time and counters, and return them in landing order."""
    ts = parse_instant(F.col(created_at))
    return df.select(
        *[c for c in df.columns if c not in ("tweet_type", "work_location", "year", "month", "day", "hour")],
        classify_tweet_type(text, tweet_type_rules, tweet_type_default).alias("tweet_type"),
        classify_work_location(text).alias("work_location"),
        *hour_parts(ts),
    ).select(*LANDING_COLUMNS)


def landing_from_wire(parsed: DataFrame, metrics="name", tweet_type_rules=None, tweet_type_default="Other") -> DataFrame:
    """Landing rows from parsed wire records (see ``parse_json_records``).

    ``metrics='name'`` reads counters by key; ``'position'`` reproduces the
    historical split-by-position reading."""
    counters = metrics_by_name("public_metrics") if metrics == "name" else metrics_by_position("public_metrics")
    verified = F.col("author_verified")
    rows = parsed.select(
        "tweet_id",
        "tweet_text",
        "created_at",
        location_or_default("location").alias("location"),
        "language",
        "author_name",
        F.when(verified.isin("true", "false"), verified).alias("author_verified"),
        *counters,
    )
    return enrich(rows, tweet_type_rules=tweet_type_rules, tweet_type_default=tweet_type_default)


def greatest_per_key(df: DataFrame, key: str, order) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` then by every other
    column in table order, NULL lowest and text by code point.

    Expressed as ``max(struct(...))`` so the reduction is a partial (map-side)
    plus final aggregate: repeated captures of a hot post collapse before the
    shuffle instead of being sorted together in one task."""
    cols = df.columns
    ordered = list(order) + [c for c in cols if c != key and c not in order]
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*ordered)).alias("_best"))
    return best.select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in cols])


def latest_capture_per_post(landing: DataFrame) -> DataFrame:
    """One row per tweet_id: the capture with the highest counters (retweets,
    replies, likes, quotes, then the remaining columns)."""
    return greatest_per_key(landing.select(*LANDING_COLUMNS), "tweet_id", COUNTERS)


# Expected-result SQL (DuckDB) over the landing_archive table: one row per post, the
# capture with the greatest counters, then the other columns, NULL lowest.
LATEST_POSTS_CTE = """
WITH posts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY tweet_id ORDER BY
        retweet_count DESC NULLS LAST, reply_count DESC NULLS LAST,
        like_count DESC NULLS LAST, quote_count DESC NULLS LAST,
        tweet_text DESC NULLS LAST, created_at DESC NULLS LAST, location DESC NULLS LAST,
        language DESC NULLS LAST, author_name DESC NULLS LAST, author_verified DESC NULLS LAST,
        tweet_type DESC NULLS LAST, work_location DESC NULLS LAST,
        year DESC NULLS LAST, month DESC NULLS LAST, day DESC NULLS LAST, hour DESC NULLS LAST) AS rn
    FROM landing_archive WHERE tweet_id IS NOT NULL)
  WHERE rn = 1)
"""

LATEST_CAPTURE_PER_POST_SQL = LATEST_POSTS_CTE + "SELECT * FROM posts"
