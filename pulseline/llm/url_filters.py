"""Blocklists applied to web captures as the lists stood at fetch time.

A list is a history of dated changes: a domain is added, changed or removed. Each
change holds until the next one for its domain, which gives validity intervals.
Intervals are cut at month ends, so a capture meets only the changes of its own
month: an equality join on domain and month, decided by the time of day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The lower-case host of an address, without user, port and final dot; empty
    where there is none."""
    host = F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.rtrim(host, F.lit("."))


def domains_of(host: Column) -> Column:
    """The host and every domain above it, down to the last label."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity_intervals(changes: DataFrame, until: Column) -> DataFrame:
    """``list``, ``domain``, ``month``, ``since`` and ``till`` (exclusive) of each
    time in which a domain stood on a list, cut at month ends. ``until`` ends what
    still holds. ``action`` 'remove' takes a domain off; anything else puts it on.
    Of changes at one instant, a removal counts last. Changes that lack a list,
    domain or time take no part."""
    usable = changes.select("list", F.lower(F.trim("domain")).alias("domain"), "changed_at", F.coalesce(F.col("action") == "remove", F.lit(False)).alias("off"))
    usable = usable.dropna().groupBy("list", "domain", "changed_at").agg(F.max("off").alias("off"))
    following = F.lead("changed_at").over(Window.partitionBy("list", "domain").orderBy("changed_at"))
    spans = usable.withColumn("next", F.coalesce(following, until)).where(~F.col("off") & (F.col("changed_at") < F.col("next")))
    months = F.sequence(F.trunc("changed_at", "month"), F.trunc("next", "month"), F.expr("interval 1 month"))
    cut = spans.select("list", "domain", F.explode(months).alias("month"), "changed_at", "next")
    return cut.select("list", "domain", "month", F.greatest("changed_at", F.col("month").cast("timestamp")).alias("since"), F.least("next", F.add_months("month", 1).cast("timestamp")).alias("till")).where("since < till")


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """One row for each distinct ``page_id``, ``url`` and ``fetched_at`` of
    ``captures``: these, ``host``, ``lists`` (names of the lists that held the host
    or a domain above it at that time, sorted) and ``blocked``.

    A capture without a time or host is on no list."""
    capture = ["page_id", "url", "fetched_at"]
    pages = captures.select(*capture).distinct().withColumn("host", host_of(F.col("url")))
    last = captures.agg(F.max("fetched_at").alias("last")).first()["last"]
    active = validity_intervals(changes, F.lit(last).cast("timestamp") + F.expr("interval 1 second"))
    asked = pages.where("host != '' and fetched_at is not null").select(*capture, F.trunc("fetched_at", "month").alias("month"), F.explode(domains_of(F.col("host"))).alias("domain"))
    hits = asked.join(active, ["domain", "month"]).where("since <= fetched_at and fetched_at < till").select(*capture, "list", F.lit("").alias("host"))
    every = pages.select(*capture, F.lit(None).cast("string").alias("list"), "host").unionByName(hits)
    found = every.groupBy(*capture).agg(F.max("host").alias("host"), F.array_sort(F.collect_set("list")).alias("lists"))
    return found.withColumn("blocked", F.size("lists") > 0)
