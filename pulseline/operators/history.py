"""The history of values that change over time, as versions with their validity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseline.functions.timeparts import MICROS_PER_DAY


def author_sightings(pages: DataFrame) -> DataFrame:
    """What the saved pages say of each author at each time: ``user_id``, ``seen_at``,
    ``name`` and ``verified``. A page's first entry for an author counts; of pages
    fetched at the same time, the one with the lowest id."""
    users = pages.where("fetched_at is not null").select("page_id", "fetched_at", F.posexplode("includes.users").alias("_pos", "_user"))
    first = F.min(F.struct("page_id", "_pos", F.col("_user.name").alias("name"), F.col("_user.verified").alias("verified")))
    seen = users.where("_user.id is not null").groupBy(F.col("_user.id").alias("user_id"), F.col("fetched_at").alias("seen_at")).agg(first.alias("_first"))
    return seen.select("user_id", "seen_at", "_first.name", "_first.verified")


def versions(sightings: DataFrame, key: str, at: str, values: list[str]) -> DataFrame:
    """Runs of equal ``values`` of each ``key`` as validity intervals: ``version``
    (from 1), ``valid_from`` and ``valid_to`` (NULL for the latest). NULLs are equal;
    values that return start a new version. Each key has one row for each time.

    Runs are first found within each day. What is left, a row for each day and each
    change, is then ordered by key, so a busy key is never ordered whole."""
    value = F.struct(*values)
    changed = lambda w: ~F.lag(value).over(w).eqNullSafe(value)
    day = F.floor(F.unix_micros(at) / F.lit(MICROS_PER_DAY))
    kept = sightings.withColumn("_day", day)
    for group in ([key, "_day"], [key]):
        order = Window.partitionBy(*group).orderBy(at)
        kept = kept.withColumn("_new", changed(order)).where("_new")
    order = Window.partitionBy(key).orderBy(at)
    return kept.select(key, F.row_number().over(order).alias("version"), *values, F.col(at).alias("valid_from"), F.lead(at).over(order).alias("valid_to"))


def author_history(pages: DataFrame) -> DataFrame:
    """Every display name and verified flag of each author, and when it held."""
    return versions(author_sightings(pages), "user_id", "seen_at", ["name", "verified"])
