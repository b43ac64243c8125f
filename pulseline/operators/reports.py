"""Engagement reports over landed posts.

Most reports start from ``latest_capture_per_post`` (one row per post). Wherever
a report ranks or accumulates inside a group that can be hot (one author writes
a tenth of all posts, one hour can hold a burst), the work is split: counts are
pre-aggregated per distinct value or per hour bucket first, so the window that
needs an order only ever sees a small, bounded table.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseline.functions import classify_tweet_type, classify_work_location, is_job_alert, parse_instant
from pulseline.operators.landing import LATEST_POSTS_CTE
from pulseline.functions.text import UNDETERMINED, WORK_MODES
from pulseline.functions.timeparts import (
    MICROS_PER_HOUR,
    date_of_parts,
    has_date_parts,
    has_hour_parts,
    hour_index,
    hour_index_of_parts,
)
from pulseline.schemas import HOUR_KEY, LANDING, LANDING_COLUMNS


def _hour_ts(idx) -> F.Column:
    return F.timestamp_micros(idx * F.lit(MICROS_PER_HOUR))


def _likes0():
    return F.coalesce(F.col("like_count"), F.lit(0))


def daily_engagement_rollup(posts: DataFrame) -> DataFrame:
    """Job-alert posts, likes and retweets per day, language and work mode, with
    subtotals per day and language, per day, and a grand total (ROLLUP)."""
    alerts = posts.where(is_job_alert("tweet_type") & has_date_parts()).withColumn(
        "post_date", date_of_parts()
    )
    r = alerts.rollup("post_date", "language", "work_location").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("posts"),
        F.sum("like_count").alias("likes"),
        F.sum("retweet_count").alias("retweets"),
    )
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).when(F.col("_g") == 3, 2).otherwise(3)
    return r.select(level.cast("int").alias("level"), "post_date", "language", "work_location", "posts", "likes", "retweets")


def engagement_cube_location_mode(posts: DataFrame) -> DataFrame:
    """Job-alert posts, likes and replies for every subset of (location, work
    mode) (CUBE); gid = 2 * location rolled up + work mode rolled up."""
    alerts = posts.where(is_job_alert("tweet_type"))
    c = alerts.cube("location", "work_location").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("posts"),
        F.sum("like_count").alias("likes"),
        F.sum("reply_count").alias("replies"),
    )
    return c.select(F.col("gid").cast("int").alias("gid"), "location", "work_location", "posts", "likes", "replies")


def work_mode_pivot_by_language(posts: DataFrame) -> DataFrame:
    """Per language, job-alert posts for each work mode as one wide row (a pivot
    over the known modes, computed in one conditional aggregate)."""
    alerts = posts.where(is_job_alert("tweet_type"))
    wl = F.col("work_location")
    return alerts.groupBy("language").agg(
        *[
            F.count_if(wl == F.lit(mode)).alias(name)
            for mode, name in zip(WORK_MODES, ["remote", "work_from_home", "on_office", "other"])
        ],
        F.count(F.lit(1)).alias("total"),
    )


def top_posts_per_hour(posts: DataFrame, k=5) -> DataFrame:
    """Posts ranked by likes within their hour (NULL last, ties share a rank);
    ranks up to ``k`` are kept, so ties may give more rows.

    The rank is 1 plus the posts with strictly more likes, computed on the table
    of distinct (hour, like_count) counts and joined back, so a busy hour is never
    sorted whole in one task."""
    p = posts.where(has_hour_parts()).select(*HOUR_KEY, "tweet_id", "like_count")
    values = p.groupBy(*HOUR_KEY, "like_count").agg(F.count(F.lit(1)).alias("_n"))
    w = (
        Window.partitionBy(*HOUR_KEY)
        .orderBy(F.col("like_count").desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = values.select(
        *[F.col(c).alias(f"_r_{c}") for c in HOUR_KEY],
        F.col("like_count").alias("_r_like"),
        (F.lit(1) + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("int").alias("rank"),
    ).where(F.col("rank") <= k)
    cond = [F.col(c) == F.col(f"_r_{c}") for c in HOUR_KEY] + [F.col("like_count").eqNullSafe(F.col("_r_like"))]
    return p.join(ranked, cond).select(*HOUR_KEY, "tweet_id", "like_count", "rank")


def rank_desc(df: DataFrame, value: str, name="rank") -> DataFrame:
    """rank = 1 + rows with a strictly greater ``value``, via per-value counts."""
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(value, (F.lit(1) + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("int").alias(name))
    return df.join(ranks, value)


def top_authors_by_engagement(posts: DataFrame, k=100) -> DataFrame:
    """Authors ranked by total likes; ranks up to ``k`` kept, ties included.

    The k-th largest total (a distributed top-k) is the cut-off, so only the
    authors that make the cut are ranked."""
    per_author = posts.groupBy("author_name").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(_likes0()).alias("likes"),
        F.sum(F.coalesce(F.col("retweet_count"), F.lit(0))).alias("retweets"),
    )
    cutoff = per_author.select("likes").orderBy(F.col("likes").desc()).limit(k).agg(F.min("likes"))
    kept = per_author.where(F.col("likes") >= cutoff.scalar())
    return rank_desc(kept, "likes").select("author_name", "posts", "likes", "retweets", "rank")


def location_daily_rank(posts: DataFrame) -> DataFrame:
    """Known places per day, dense-ranked by their number of posts."""
    known = posts.where(
        has_date_parts() & F.col("location").isNotNull() & ~F.col("location").isin("", UNDETERMINED)
    )
    daily = known.groupBy(date_of_parts().alias("post_date"), "location").agg(F.count(F.lit(1)).alias("posts"))
    w = Window.partitionBy("post_date").orderBy(F.col("posts").desc())
    return daily.select("post_date", "location", "posts", F.dense_rank().over(w).cast("int").alias("dense_rank"))


def author_running_totals(posts: DataFrame) -> DataFrame:
    """Per author, in posting order (instant, then tweet_id): the post's 1-based
    number and the running sum of likes.

    A hot author is split into hour buckets: bucket totals are prefix-summed on
    a small per-author table, then each bucket is numbered on its own and offset
    by the totals of the buckets before it."""
    p = posts.withColumn("_ts", parse_instant(F.col("created_at"))).where(F.col("_ts").isNotNull())
    p = p.select("author_name", "tweet_id", "_ts", _likes0().alias("_likes"), hour_index(F.col("_ts")).alias("_b"))
    buckets = p.groupBy("author_name", "_b").agg(F.count(F.lit(1)).alias("_n"), F.sum("_likes").alias("_l"))
    before = Window.partitionBy("author_name").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(
        "author_name",
        "_b",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n0"),
        F.coalesce(F.sum("_l").over(before), F.lit(0)).alias("_l0"),
    )
    w = Window.partitionBy("author_name", "_b").orderBy("_ts", "tweet_id")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return p.join(offsets, ["author_name", "_b"]).select(
        "author_name",
        "tweet_id",
        F.col("_ts").alias("created_ts"),
        (F.col("_n0") + F.row_number().over(w)).cast("long").alias("post_number"),
        (F.col("_l0") + F.sum("_likes").over(upto)).cast("long").alias("running_likes"),
    )


def _alert_hours(posts: DataFrame) -> DataFrame:
    return posts.where(is_job_alert("tweet_type") & has_hour_parts()).select(
        "work_location", hour_index_of_parts().alias("_h"), _likes0().alias("_likes")
    )


def hourly_moving_average(posts: DataFrame, hours=24) -> DataFrame:
    """Per work mode and hour with job alerts: likes, and the trailing average
    over the last ``hours`` hours counting empty hours as 0."""
    hourly = _alert_hours(posts).groupBy("work_location", "_h").agg(F.sum("_likes").alias("likes"))
    w = Window.partitionBy("work_location").orderBy("_h").rangeBetween(-(hours - 1), 0)
    return hourly.select(
        "work_location",
        _hour_ts(F.col("_h")).alias("hour_start"),
        F.col("likes").cast("long").alias("likes"),
        (F.sum("likes").over(w) / F.lit(float(hours))).alias("avg_likes_24h"),
    )


def hour_over_hour_change(posts: DataFrame) -> DataFrame:
    """Per place and hour with posts: likes against the same place's previous
    calendar hour (0 when it had no posts)."""
    hourly = (
        posts.where(has_hour_parts())
        .groupBy("location", hour_index_of_parts().alias("_h"))
        .agg(F.sum(_likes0()).alias("likes"))
    )
    w = Window.partitionBy("location").orderBy("_h").rangeBetween(-1, -1)
    prev = F.coalesce(F.sum("likes").over(w), F.lit(0))
    return hourly.select(
        "location",
        _hour_ts(F.col("_h")).alias("hour_start"),
        F.col("likes").cast("long").alias("likes"),
        prev.cast("long").alias("prev_likes"),
        (F.col("likes") - prev).cast("long").alias("change"),
    )


def _calendar(hours: DataFrame) -> DataFrame:
    """Every hour index from the smallest to the largest in ``hours._h``; its
    size follows the covered time span, not the data volume."""
    bounds = hours.agg(F.min("_h").alias("lo"), F.max("_h").alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("_h"))


def hourly_calendar_fill(posts: DataFrame) -> DataFrame:
    """Job-alert posts and likes for every hour of the covered span and every
    work mode, 0 where nothing was posted."""
    alerts = _alert_hours(posts)
    hourly = alerts.groupBy("_h", "work_location").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("_likes").alias("likes")
    )
    grid = _calendar(alerts).select("_h", F.explode(F.array(*[F.lit(m) for m in WORK_MODES])).alias("work_location"))
    return grid.join(hourly, ["_h", "work_location"], "left").select(
        _hour_ts(F.col("_h")).alias("hour_start"),
        "work_location",
        F.coalesce("posts", F.lit(0)).cast("long").alias("posts"),
        F.coalesce("likes", F.lit(0)).cast("long").alias("likes"),
    )


def job_alert_share_by_language_daily(posts: DataFrame) -> DataFrame:
    daily = posts.where(has_date_parts()).groupBy(date_of_parts().alias("post_date"), "language")
    return daily.agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(is_job_alert("tweet_type")).alias("job_alerts")
    ).withColumn("share", F.col("job_alerts") / F.col("posts"))


def verified_engagement_comparison(posts: DataFrame) -> DataFrame:
    daily = posts.where(has_date_parts()).groupBy(date_of_parts().alias("post_date"), "author_verified")
    return daily.agg(F.count(F.lit(1)).alias("posts"), F.avg("like_count").alias("avg_likes"))


def engagement_anomaly_hours(posts: DataFrame, window_hours=24, threshold=3.0) -> DataFrame:
    """Hours whose likes exceed the mean of the previous ``window_hours``
    calendar hours by more than ``threshold`` sample standard deviations."""
    hourly = posts.where(has_hour_parts()).groupBy(hour_index_of_parts().alias("_h")).agg(
        F.sum(_likes0()).alias("_likes")
    )
    filled = _calendar(hourly).join(hourly, "_h", "left").select(
        "_h", F.coalesce("_likes", F.lit(0)).cast("long").alias("likes")
    )
    w = Window.orderBy("_h").rangeBetween(-window_hours, -1)
    stats = filled.select(
        "_h",
        "likes",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("likes").over(w).alias("mean_24h"),
        F.stddev_samp("likes").over(w).alias("std_24h"),
    )
    z = (F.col("likes") - F.col("mean_24h")) / F.col("std_24h")
    return (
        stats.where((F.col("_n") == window_hours) & (F.col("std_24h") > 0))
        .select(_hour_ts(F.col("_h")).alias("hour_start"), "likes", "mean_24h", "std_24h", z.alias("z"))
        .where(F.col("z") > threshold)
    )


def author_profiles(landing: DataFrame) -> DataFrame:
    """One row per author over every landed row: rows, posts, job-alert posts,
    languages, first and last post instant, and whether ever verified."""
    ts = parse_instant(F.col("created_at"))
    return landing.groupBy("author_name").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.countDistinct("tweet_id").alias("posts"),
        F.countDistinct(F.when(is_job_alert("tweet_type"), F.col("tweet_id"))).alias("job_alert_posts"),
        F.countDistinct("language").alias("languages"),
        F.min(ts).alias("first_post"),
        F.max(ts).alias("last_post"),
        F.coalesce(F.max(F.col("author_verified") == F.lit("true")), F.lit(False)).alias("ever_verified"),
    )


def _distinct_rows(landing: DataFrame) -> DataFrame:
    """Exact repeats collapsed (NULL equal to NULL), with how often each landed."""
    return landing.groupBy(*LANDING_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))


def engagement_growth_between_captures(landing: DataFrame) -> DataFrame:
    """Posts with two or more distinct captures, and how far each counter grew."""
    d = _distinct_rows(landing)

    def growth(c):
        return (F.max(c) - F.min(c)).cast("long")

    g = d.groupBy("tweet_id").agg(
        F.count(F.lit(1)).alias("captures"),
        F.sum("_rows").alias("landed_rows"),
        growth("like_count").alias("like_growth"),
        growth("retweet_count").alias("retweet_growth"),
        growth("reply_count").alias("reply_growth"),
    )
    return g.where(F.col("captures") >= 2)


def duplicate_capture_audit(landing: DataFrame) -> DataFrame:
    """Posts landed more than once: rows, distinct rows, and the columns whose
    value (NULL counting as one) differs between them."""
    d = _distinct_rows(landing)
    others = [c for c in LANDING_COLUMNS if c != "tweet_id"]

    def differs(c):
        n = F.count(c)
        return (F.min(c) != F.max(c)) | ((n > 0) & (n < F.count(F.lit(1))))

    g = d.groupBy("tweet_id").agg(
        F.sum("_rows").alias("landed_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.coalesce(differs(c), F.lit(False)).alias(f"_d_{c}") for c in others],
    )
    names = F.array_compact(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in others]))
    return g.where(F.col("landed_rows") >= 2).select(
        "tweet_id", F.col("landed_rows").cast("long"), "distinct_rows", names.alias("differing_columns")
    )


_WHITE = r"\p{IsWhite_Space}"


def column_quality_profile(landing: DataFrame, schema=LANDING) -> DataFrame:
    """Per column: NULLs, empty and padded text, and exact distinct values.

    The table is unpivoted to (column, value) once; a partial aggregate per
    distinct value keeps the exact distinct counts distributed."""
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(i + 1).alias("ordinal"),
                    F.lit(f.dataType.simpleString() == "string").alias("is_text"),
                    F.col(f.name).cast("string").alias("v"),
                )
                for i, f in enumerate(schema.fields)
            ]
        )
    )
    long = landing.select(cells.alias("c")).select("c.*")
    values = long.groupBy("column_name", "ordinal", "is_text", "v").agg(F.count(F.lit(1)).alias("_n"))
    v = F.col("v")
    padded = (v != F.lit("")) & v.rlike(rf"^{_WHITE}|{_WHITE}\z")

    def count_when(cond):
        return F.sum(F.when(cond, F.col("_n")).otherwise(F.lit(0)))

    prof = values.groupBy("column_name", "ordinal", "is_text").agg(
        count_when(v.isNull()).alias("nulls"),
        count_when(v == F.lit("")).alias("empties"),
        count_when(padded).alias("padded"),
        F.count("v").alias("distinct_values"),
    )
    def text_only(c):
        return F.when(F.col("is_text"), F.col(c).cast("long"))

    return prof.select(
        "column_name",
        F.col("ordinal").cast("int"),
        F.col("nulls").cast("long"),
        text_only("empties").alias("empties"),
        text_only("padded").alias("padded"),
        F.col("distinct_values").cast("long"),
    )


def label_drift_audit(landing: DataFrame) -> DataFrame:
    """Per day: rows whose stored labels disagree with today's text rules."""
    stored_type = F.lower(F.regexp_replace("tweet_type", rf"^{_WHITE}+|{_WHITE}+\z", ""))
    rows = landing.where(has_date_parts())
    type_miss = ~stored_type.eqNullSafe(F.lower(classify_tweet_type("tweet_text")))
    mode_miss = ~F.col("work_location").eqNullSafe(classify_work_location("tweet_text"))
    return rows.groupBy(date_of_parts().alias("post_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(type_miss).alias("type_mismatches"),
        F.count_if(mode_miss).alias("mode_mismatches"),
        F.count_if(F.col("location") == F.lit(UNDETERMINED)).alias("undetermined"),
    )


def sampled_engagement_estimate(posts: DataFrame, fraction=0.01, seed=20250602) -> DataFrame:
    """Daily post and like totals estimated from an independent ``fraction``
    sample of posts. Inclusion is a hash of (seed, tweet_id), so a recomputed
    task after an executor loss draws exactly the same sample."""
    scale = 1.0 / fraction
    buckets = 1_000_000
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("tweet_id")), F.lit(buckets))
    kept = posts.where(has_date_parts() & (draw < F.lit(int(round(fraction * buckets)))))
    return kept.groupBy(date_of_parts().alias("post_date")).agg(
        F.count(F.lit(1)).alias("sampled_posts"),
        (F.count(F.lit(1)) * F.lit(scale)).alias("est_posts"),
        (F.sum(_likes0()) * F.lit(scale)).alias("est_likes"),
    )


def approx_distinct_authors_hourly(landing: DataFrame, rsd=0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per UTC hour."""
    return (
        landing.where(has_hour_parts())
        .groupBy(_hour_ts(hour_index_of_parts()).alias("hour_start"))
        .agg(F.approx_count_distinct("author_name", rsd).cast("double").alias("approx_authors"))
    )


def approx_like_quantiles_by_work_mode(posts: DataFrame, accuracy=10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of likes per work mode
    (Greenwald-Khanna summaries merged across partitions)."""
    q = F.percentile_approx("like_count", [0.5, 0.9, 0.99], accuracy)
    agg = posts.where(F.col("like_count").isNotNull()).groupBy("work_location").agg(
        F.count(F.lit(1)).alias("posts"), q.alias("_q")
    )
    return agg.select(
        "work_location", "posts", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


# Expected-result SQL (DuckDB) over landing_archive; reports on posts start from the
# one-row-per-post CTE.

_ALERT = "lower(tweet_type) = 'job alert'"
_HOUR_OK = "year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL"
_DATE_OK = "year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL"
_HOUR_START = "make_timestamp(year, month, day, hour, 0, 0)"

DAILY_ENGAGEMENT_ROLLUP_SQL = LATEST_POSTS_CTE + f"""
SELECT CAST(CASE GROUPING(post_date, language, work_location) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INT) AS level,
       post_date, language, work_location, COUNT(*) AS posts,
       CAST(SUM(like_count) AS BIGINT) AS likes, CAST(SUM(retweet_count) AS BIGINT) AS retweets
FROM (SELECT *, make_date(year, month, day) AS post_date FROM posts WHERE {_ALERT} AND {_DATE_OK})
GROUP BY ROLLUP (post_date, language, work_location)
"""

ENGAGEMENT_CUBE_LOCATION_MODE_SQL = LATEST_POSTS_CTE + f"""
SELECT CAST(GROUPING(location, work_location) AS INT) AS gid, location, work_location, COUNT(*) AS posts,
       CAST(SUM(like_count) AS BIGINT) AS likes, CAST(SUM(reply_count) AS BIGINT) AS replies
FROM posts WHERE {_ALERT}
GROUP BY CUBE (location, work_location)
"""

WORK_MODE_PIVOT_BY_LANGUAGE_SQL = LATEST_POSTS_CTE + f"""
SELECT language,
       COUNT(*) FILTER (WHERE work_location = 'Remote') AS remote,
       COUNT(*) FILTER (WHERE work_location = 'Work From Home') AS work_from_home,
       COUNT(*) FILTER (WHERE work_location = 'On Office') AS on_office,
       COUNT(*) FILTER (WHERE work_location = 'Other') AS other,
       COUNT(*) AS total
FROM posts WHERE {_ALERT} GROUP BY language
"""

TOP_POSTS_PER_HOUR_SQL = LATEST_POSTS_CTE + f"""
SELECT * FROM (
  SELECT year, month, day, hour, tweet_id, like_count,
         CAST(rank() OVER (PARTITION BY year, month, day, hour ORDER BY like_count DESC NULLS LAST) AS INT) AS rank
  FROM posts WHERE {_HOUR_OK})
WHERE rank <= 5
"""

TOP_AUTHORS_BY_ENGAGEMENT_SQL = LATEST_POSTS_CTE + """
SELECT * FROM (
  SELECT author_name, COUNT(*) AS posts,
         CAST(SUM(COALESCE(like_count, 0)) AS BIGINT) AS likes,
         CAST(SUM(COALESCE(retweet_count, 0)) AS BIGINT) AS retweets,
         CAST(rank() OVER (ORDER BY SUM(COALESCE(like_count, 0)) DESC) AS INT) AS rank
  FROM posts GROUP BY author_name)
WHERE rank <= 100
"""

LOCATION_DAILY_RANK_SQL = LATEST_POSTS_CTE + f"""
SELECT post_date, location, posts,
       CAST(dense_rank() OVER (PARTITION BY post_date ORDER BY posts DESC) AS INT) AS dense_rank
FROM (SELECT make_date(year, month, day) AS post_date, location, COUNT(*) AS posts
      FROM posts WHERE {_DATE_OK} AND location IS NOT NULL AND location NOT IN ('', 'UnDetermined')
      GROUP BY ALL)
"""

HOURLY_MOVING_AVERAGE_SQL = LATEST_POSTS_CTE + f"""
, h AS (SELECT work_location, {_HOUR_START} AS hour_start, SUM(COALESCE(like_count, 0)) AS likes
        FROM posts WHERE {_ALERT} AND {_HOUR_OK} GROUP BY ALL)
SELECT work_location, hour_start, CAST(likes AS BIGINT) AS likes,
       SUM(likes) OVER (PARTITION BY work_location ORDER BY hour_start
                        RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW) / 24.0 AS avg_likes_24h
FROM h
"""

HOUR_OVER_HOUR_CHANGE_SQL = LATEST_POSTS_CTE + f"""
, h AS (SELECT location, {_HOUR_START} AS hour_start, SUM(COALESCE(like_count, 0)) AS likes
        FROM posts WHERE {_HOUR_OK} GROUP BY ALL)
SELECT h.location, h.hour_start, CAST(h.likes AS BIGINT) AS likes,
       CAST(COALESCE(p.likes, 0) AS BIGINT) AS prev_likes, CAST(h.likes - COALESCE(p.likes, 0) AS BIGINT) AS change
FROM h LEFT JOIN h p ON p.location IS NOT DISTINCT FROM h.location AND p.hour_start = h.hour_start - INTERVAL 1 HOUR
"""

HOURLY_CALENDAR_FILL_SQL = LATEST_POSTS_CTE + f"""
, a AS (SELECT {_HOUR_START} AS hour_start, work_location, like_count FROM posts WHERE {_ALERT} AND {_HOUR_OK}),
cal AS (SELECT unnest(generate_series((SELECT min(hour_start) FROM a), (SELECT max(hour_start) FROM a), INTERVAL 1 HOUR)) AS hour_start),
modes AS (SELECT * FROM (VALUES ('Remote'), ('Work From Home'), ('On Office'), ('Other')) m(work_location))
SELECT c.hour_start, m.work_location, COUNT(a.work_location) AS posts, CAST(COALESCE(SUM(a.like_count), 0) AS BIGINT) AS likes
FROM cal c CROSS JOIN modes m LEFT JOIN a ON a.hour_start = c.hour_start AND a.work_location = m.work_location
GROUP BY c.hour_start, m.work_location
"""

JOB_ALERT_SHARE_BY_LANGUAGE_DAILY_SQL = LATEST_POSTS_CTE + f"""
SELECT make_date(year, month, day) AS post_date, language, COUNT(*) AS posts,
       COUNT(*) FILTER (WHERE {_ALERT}) AS job_alerts,
       COUNT(*) FILTER (WHERE {_ALERT}) / COUNT(*) AS share
FROM posts WHERE {_DATE_OK} GROUP BY ALL
"""

VERIFIED_ENGAGEMENT_COMPARISON_SQL = LATEST_POSTS_CTE + f"""
SELECT make_date(year, month, day) AS post_date, author_verified, COUNT(*) AS posts, AVG(like_count) AS avg_likes
FROM posts WHERE {_DATE_OK} GROUP BY ALL
"""

ENGAGEMENT_ANOMALY_HOURS_SQL = LATEST_POSTS_CTE + f"""
, h AS (SELECT {_HOUR_START} AS hour_start, SUM(COALESCE(like_count, 0)) AS likes FROM posts WHERE {_HOUR_OK} GROUP BY ALL),
cal AS (SELECT unnest(generate_series((SELECT min(hour_start) FROM h), (SELECT max(hour_start) FROM h), INTERVAL 1 HOUR)) AS hour_start),
f AS (SELECT c.hour_start, CAST(COALESCE(h.likes, 0) AS BIGINT) AS likes FROM cal c LEFT JOIN h USING (hour_start)),
s AS (SELECT hour_start, likes,
             COUNT(*) OVER w AS n, AVG(likes) OVER w AS mean_24h, STDDEV_SAMP(likes) OVER w AS std_24h
      FROM f WINDOW w AS (ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT hour_start, likes, mean_24h, std_24h, (likes - mean_24h) / std_24h AS z
FROM s WHERE n = 24 AND std_24h > 0 AND (likes - mean_24h) / std_24h > 3
"""

ENGAGEMENT_GROWTH_BETWEEN_CAPTURES_SQL = """
WITH d AS (SELECT *, COUNT(*) AS n FROM landing_archive GROUP BY ALL)
SELECT tweet_id, COUNT(*) AS captures, CAST(SUM(n) AS BIGINT) AS landed_rows,
       CAST(MAX(like_count) - MIN(like_count) AS BIGINT) AS like_growth,
       CAST(MAX(retweet_count) - MIN(retweet_count) AS BIGINT) AS retweet_growth,
       CAST(MAX(reply_count) - MIN(reply_count) AS BIGINT) AS reply_growth
FROM d GROUP BY tweet_id HAVING COUNT(*) >= 2
"""

_AUDITED = [c for c in LANDING_COLUMNS if c != "tweet_id"]
DUPLICATE_CAPTURE_AUDIT_SQL = (
    """
WITH d AS (SELECT *, COUNT(*) AS n FROM landing_archive GROUP BY ALL)
SELECT tweet_id, CAST(SUM(n) AS BIGINT) AS landed_rows, COUNT(*) AS distinct_rows,
       list_filter(["""
    + ", ".join(
        f"CASE WHEN COUNT(DISTINCT {c}) + MAX(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END"
        for c in _AUDITED
    )
    + """], lambda x: x IS NOT NULL) AS differing_columns
FROM d GROUP BY tweet_id HAVING SUM(n) >= 2
"""
)
