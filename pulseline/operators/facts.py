"""Engagement facts over the dimensions.

Every dimension row stands for one landed row, so a post landed k times meets
itself k times in each join. The detail facts keep that multiplication, as the
joins define it. The hourly aggregates reach the same sums without building the
multiplied rows: per post they pre-aggregate the measures once (a partial
aggregate that absorbs hot, often re-landed posts before the shuffle), then
scale each job-alert row by how many partner rows it would have met.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseline.functions import is_job_alert
from pulseline.schemas import DIM_PROPERTIES, HOUR_KEY

ENGAGEMENT_GROUP = ["tweet_type", "language", "work_location", "hour", "day", "month", "year"]
LOCATION_GROUP = ["location", "hour", "day", "month", "year"]
PROPERTIES = DIM_PROPERTIES + HOUR_KEY


def filter_job_alerts(properties: DataFrame) -> DataFrame:
    """Property rows whose label lower-cases to exactly 'job alert'."""
    return properties.select(*PROPERTIES).where(is_job_alert("tweet_type"))


def join_properties_metrics(properties: DataFrame, metrics: DataFrame, measures=("retweet_count", "like_count", "reply_count")) -> DataFrame:
    """Each job-alert property row paired with each metrics row of its post."""
    m = metrics.select("tweet_id", *measures)
    return filter_job_alerts(properties).join(m, "tweet_id", "inner")


def fact_engagement(properties: DataFrame, metrics: DataFrame, text: DataFrame) -> DataFrame:
    """Detail fact: job-alert properties with likes, retweets and non-NULL text."""
    pm = join_properties_metrics(properties, metrics, ("retweet_count", "like_count"))
    t = text.select("tweet_id", "tweet_text").where(F.col("tweet_text").isNotNull())
    return pm.join(t, "tweet_id", "inner")


def join_author_location(author: DataFrame, properties: DataFrame, metrics: DataFrame) -> DataFrame:
    """The author row's place attached to every job-alert property-metrics pair."""
    pm = join_properties_metrics(properties, metrics)
    a = author.select("tweet_id", "location")
    return a.join(pm, "tweet_id", "inner").select(
        "tweet_id", "location", "tweet_type", *HOUR_KEY, "retweet_count", "like_count", "reply_count"
    )


def _post_measures(metrics: DataFrame) -> DataFrame:
    return (
        metrics.where(F.col("tweet_id").isNotNull())
        .groupBy("tweet_id")
        .agg(
            F.sum("retweet_count").alias("_retweets"),
            F.sum("like_count").alias("_likes"),
            F.sum("reply_count").alias("_replies"),
            F.count(F.lit(1)).alias("_rows"),
        )
    )


def fact_engagement_hourly(properties: DataFrame, metrics: DataFrame, text: DataFrame) -> DataFrame:
    """Likes and retweets of job alerts per type, language, work mode and hour,
    equal to grouping ``fact_engagement``."""
    texts = (
        text.where(F.col("tweet_text").isNotNull() & F.col("tweet_id").isNotNull())
        .groupBy("tweet_id")
        .agg(F.count(F.lit(1)).alias("_texts"))
    )
    alerts = filter_job_alerts(properties).select("tweet_id", *ENGAGEMENT_GROUP)
    joined = alerts.join(_post_measures(metrics), "tweet_id").join(texts, "tweet_id")
    n = F.col("_texts")
    return joined.groupBy(*ENGAGEMENT_GROUP).agg(
        F.sum(n * F.col("_likes")).alias("like_count"),
        F.sum(n * F.col("_retweets")).alias("retweet_count"),
    )


def fact_engagement_hourly_from_landing(landing: DataFrame) -> DataFrame:
    """``fact_engagement_hourly`` when all dimensions are the same landed rows:
    per-post sums and the number of non-NULL texts come from one scan and one
    partial aggregate, then scale each job-alert row."""
    per_post = (
        landing.where(F.col("tweet_id").isNotNull())
        .groupBy("tweet_id")
        .agg(
            F.sum("retweet_count").alias("_retweets"),
            F.sum("like_count").alias("_likes"),
            F.count("tweet_text").alias("_texts"),
        )
        .where(F.col("_texts") > 0)
    )
    alerts = filter_job_alerts(landing.select(*PROPERTIES)).select("tweet_id", *ENGAGEMENT_GROUP)
    n = F.col("_texts")
    return alerts.join(per_post, "tweet_id").groupBy(*ENGAGEMENT_GROUP).agg(
        F.sum(n * F.col("_likes")).alias("like_count"),
        F.sum(n * F.col("_retweets")).alias("retweet_count"),
    )


def fact_location_hourly(author: DataFrame, properties: DataFrame, metrics: DataFrame) -> DataFrame:
    """Retweets, likes, replies and row count of job alerts per place and hour,
    equal to grouping ``join_author_location``."""
    places = (
        author.where(F.col("tweet_id").isNotNull())
        .groupBy("tweet_id", "location")
        .agg(F.count(F.lit(1)).alias("_authors"))
    )
    alerts = filter_job_alerts(properties).select("tweet_id", *HOUR_KEY)
    joined = alerts.join(_post_measures(metrics), "tweet_id").join(places, "tweet_id")
    n = F.col("_authors")
    return joined.groupBy(*LOCATION_GROUP).agg(
        F.sum(n * F.col("_retweets")).alias("retweets"),
        F.sum(n * F.col("_likes")).alias("likes"),
        F.sum(n * F.col("_replies")).alias("replies"),
        F.sum(n * F.col("_rows")).alias("tweet_count"),
    )


def facts_from_posts(posts: DataFrame):
    """The three facts over rows that hold one row per post (no repeats), as an
    incremental refresh keeps them; the joins collapse to filters."""
    alerts = posts.where(is_job_alert("tweet_type") & F.col("tweet_id").isNotNull())
    with_text = alerts.where(F.col("tweet_text").isNotNull())
    detail = with_text.select(*PROPERTIES, "retweet_count", "like_count", "tweet_text")
    hourly = with_text.groupBy(*ENGAGEMENT_GROUP).agg(
        F.sum("like_count").alias("like_count"), F.sum("retweet_count").alias("retweet_count")
    )
    located = alerts.groupBy(*LOCATION_GROUP).agg(
        F.sum("retweet_count").alias("retweets"),
        F.sum("like_count").alias("likes"),
        F.sum("reply_count").alias("replies"),
        F.count(F.lit(1)).alias("tweet_count"),
    )
    return detail, hourly, located


# Expected-result SQL (DuckDB): each landing_archive row is one row of every
# dimension, and the joins multiply repeated tweet_id exactly as the detail
# facts do.
FILTER_JOB_ALERTS_SQL = """
SELECT tweet_id, work_location, tweet_type, created_at, language, year, month, day, hour
FROM landing_archive WHERE lower(tweet_type) = 'job alert'
"""

JOIN_PROPERTIES_METRICS_SQL = """
SELECT p.tweet_id, p.work_location, p.tweet_type, p.created_at, p.language, p.year, p.month, p.day, p.hour,
       m.retweet_count, m.like_count, m.reply_count
FROM landing_archive p JOIN landing_archive m ON p.tweet_id = m.tweet_id
WHERE lower(p.tweet_type) = 'job alert'
"""

FACT_ENGAGEMENT_SQL = """
SELECT p.tweet_id, p.work_location, p.tweet_type, p.created_at, p.language, p.year, p.month, p.day, p.hour,
       m.retweet_count, m.like_count, x.tweet_text
FROM landing_archive p
JOIN landing_archive m ON p.tweet_id = m.tweet_id
JOIN landing_archive x ON p.tweet_id = x.tweet_id AND x.tweet_text IS NOT NULL
WHERE lower(p.tweet_type) = 'job alert'
"""

JOIN_AUTHOR_LOCATION_SQL = """
SELECT p.tweet_id, a.location, p.tweet_type, p.year, p.month, p.day, p.hour,
       m.retweet_count, m.like_count, m.reply_count
FROM landing_archive a
JOIN landing_archive p ON a.tweet_id = p.tweet_id
JOIN landing_archive m ON p.tweet_id = m.tweet_id
WHERE lower(p.tweet_type) = 'job alert'
"""

FACT_ENGAGEMENT_HOURLY_SQL = """
SELECT tweet_type, language, work_location, hour, day, month, year,
       CAST(SUM(like_count) AS BIGINT) AS like_count, CAST(SUM(retweet_count) AS BIGINT) AS retweet_count
FROM (""" + FACT_ENGAGEMENT_SQL + """)
GROUP BY tweet_type, language, work_location, hour, day, month, year
"""

FACT_LOCATION_HOURLY_SQL = """
SELECT location, hour, day, month, year,
       CAST(SUM(retweet_count) AS BIGINT) AS retweets, CAST(SUM(like_count) AS BIGINT) AS likes,
       CAST(SUM(reply_count) AS BIGINT) AS replies, COUNT(*) AS tweet_count
FROM (""" + JOIN_AUTHOR_LOCATION_SQL + """)
GROUP BY location, hour, day, month, year
"""
