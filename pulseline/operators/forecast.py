"""A forecast of next-hour likes of job alerts per work mode, and its test.

The model is linear in the previous hour's likes, those of the same hour a day
earlier and the mean of the last 24 hours. It is fitted by least squares on the
hours before the one it forecasts, all work modes together. The fit needs only
sums of the terms' products; running sums over the hours give a model for every
hour at once, and no later post can change an earlier forecast.

All tables here have one row for each hour of the span and work mode at most."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseline.functions import classify_tweet_type, is_job_alert
from pulseline.functions.timeparts import MICROS_PER_HOUR, has_hour_parts, hour_index, hour_index_of_parts
from pulseline.operators.reports import hourly_calendar_fill

TERMS = ["one", "lag_1h", "lag_24h", "mean_24h"]
PRODUCTS = [(a, b) for i, a in enumerate(TERMS) for b in [*TERMS[i:], "likes"]]
SHRINK = 1e-6


def hours_of_old_labels(posts: DataFrame) -> DataFrame:
    """Hours (``_h``) in which more than a tenth of the posts have another label than
    the current text rules give them. An earlier release called every post a job
    alert; likes of those hours would teach a false level."""
    wrong = is_job_alert("tweet_type") != is_job_alert(classify_tweet_type("tweet_text"))
    hours = posts.where(has_hour_parts()).groupBy(hour_index_of_parts().alias("_h")).agg(F.avg(F.coalesce(wrong, F.lit(False)).cast("int")).alias("_share"))
    return hours.where("_share > 0.1").select("_h", F.lit(1).alias("_old"))


def hourly_terms(posts: DataFrame) -> DataFrame:
    """Per work mode and hour of the calendar, and for the hour after it: ``likes``
    and the model's terms, NULL where the calendar doesn't reach back far enough.
    ``_usable`` says whether the hour can be learned from."""
    hours = hourly_calendar_fill(posts).select("work_location", hour_index("hour_start").alias("_h"), F.col("likes").cast("double").alias("likes"))
    after = hours.groupBy("work_location").agg((F.max("_h") + 1).alias("_h")).withColumn("likes", F.lit(None).cast("double"))
    order = Window.partitionBy("work_location").orderBy("_h")
    day = order.rowsBetween(-24, -1)
    hours = hours.unionByName(after).join(hours_of_old_labels(posts), "_h", "left")
    terms = hours.select(
        "work_location",
        "_h",
        "likes",
        F.lit(1.0).alias("one"),
        F.lag("likes", 1).over(order).alias("lag_1h"),
        F.lag("likes", 24).over(order).alias("lag_24h"),
        F.avg("likes").over(day).alias("mean_24h"),
        F.max("_old").over(order.rowsBetween(-24, 0)).isNull().alias("_recent"),
    )
    return terms.withColumn("_usable", F.col("_recent") & F.col("likes").isNotNull() & F.col("lag_24h").isNotNull()).drop("_recent")


def solved(sums: DataFrame) -> DataFrame:
    """Per hour, the weight of each term (``_w0`` and so on) that the sums of products
    lead to, by elimination. A tiny penalty keeps terms that tell the same apart;
    terms that were always 0 get no weight."""
    size = len(TERMS)
    scale = [F.greatest(F.sqrt(F.col(f"`{t}*{t}`")), F.lit(1e-150)) for t in TERMS]
    product = lambda i, j: F.col(f"`{TERMS[min(i, j)]}*{TERMS[max(i, j)]}`") / scale[i] / scale[j] + (SHRINK if i == j else 0.0)
    rows = [[*(product(i, j) for j in range(size)), F.col(f"`{t}*likes`") / scale[i]] for i, t in enumerate(TERMS)]
    columns = lambda rows: [value.alias(f"_{i}{j}") for i, row in enumerate(rows) for j, value in enumerate(row)]
    kept = ["_h", *(f"_s{i}" for i in range(size))]
    matrix = sums.select("_h", *[x.alias(f"_s{i}") for i, x in enumerate(scale)], *columns(rows))
    cell = lambda i, j: F.col(f"_{i}{j}")
    for k in range(size):
        pivot = [cell(k, j) / cell(k, k) for j in range(size + 1)]
        matrix = matrix.select(*kept, *columns([[pivot[j] if i == k else cell(i, j) - cell(i, k) * pivot[j] for j in range(size + 1)] for i in range(size)]))
    return matrix.select("_h", *[(cell(i, size) / F.col(f"_s{i}")).alias(f"_w{i}") for i in range(size)])


def forecasts(terms: DataFrame) -> DataFrame:
    """``terms`` with ``forecast``, by the model of the hours before; never below 0.
    Without such a model, or without a day of history, the last hour's likes."""
    used = lambda c: F.when(F.col("_usable"), c).otherwise(0.0)
    hourly = terms.groupBy("_h").agg(*[F.sum(used(F.col(a) * F.col(b))).alias(f"{a}*{b}") for a, b in PRODUCTS])
    before = Window.orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)
    sums = hourly.select("_h", *[F.sum(f"`{a}*{b}`").over(before).alias(f"{a}*{b}") for a, b in PRODUCTS])
    models = solved(sums.where(F.col("`one*one`") > len(TERMS)))
    value: Column = sum((F.col(f"_w{i}") * F.col(t) for i, t in enumerate(TERMS)), F.lit(0.0))
    return terms.join(models, "_h", "left").withColumn("forecast", F.greatest(F.coalesce(value, F.col("lag_1h")), F.lit(0.0))).select(*terms.columns, "forecast")


def tested(posts: DataFrame, test_hours: int) -> DataFrame:
    """The forecasts, with ``_tested`` for the last ``test_hours`` calendar hours; the
    calendar's first hour has none before it and is never tested."""
    found = forecasts(hourly_terms(posts))
    last = F.max("_h").over(Window.partitionBy("work_location"))  # the hour after the calendar
    return found.withColumn("_tested", (F.col("_h") >= last - test_hours) & F.col("likes").isNotNull() & F.col("lag_1h").isNotNull())


def mean_error(forecast: str) -> Column:
    return F.avg(F.when(F.col("_tested"), F.abs(F.col(forecast) - F.col("likes"))))


def hourly_engagement_forecast(posts: DataFrame, test_hours=48) -> DataFrame:
    """The next hour's likes of job alerts per work mode (``forecast_likes``), with the
    terms they follow from. ``mean_error`` is the mean absolute error of such
    forecasts over the last ``test_hours`` hours of all modes, ``last_hour_error``
    that of repeating the hour before."""
    found = tested(posts, test_hours)
    errors = found.agg(F.struct(mean_error("forecast").alias("mean_error"), mean_error("lag_1h").alias("last_hour_error")))
    hour = F.timestamp_micros(F.col("_h") * F.lit(MICROS_PER_HOUR)).alias("hour_start")
    ahead = found.where("likes is null").select("work_location", hour, F.col("forecast").alias("forecast_likes"), "lag_1h", "lag_24h", "mean_24h", errors.scalar().alias("_errors"))
    return ahead.select("*", "_errors.*").drop("_errors")


def hourly_engagement_forecast_backtest(posts: DataFrame, test_days=3) -> DataFrame:
    """Per work mode, over the last ``test_days`` days: the mean absolute error of the
    next-hour forecasts, and that of repeating the hour before (``naive_mae``)."""
    found = tested(posts, 24 * test_days).where("_tested").groupBy("work_location")
    return found.agg(F.count(F.lit(1)).alias("hours"), mean_error("forecast").alias("forecast_mae"), mean_error("lag_1h").alias("naive_mae"))
