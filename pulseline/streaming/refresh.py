"""Keeping dimensions and facts current as landed rows stream in.

Both hourly facts group by the UTC hour parts, so an hour can be rebuilt on
its own. Per micro-batch the job:

1. appends the batch to the archive (in its own batch partition, so a replay
   rewrites rather than duplicates);
2. finds the hours it touches: the hours of its rows, and the hours where the
   same posts already sit (a re-captured post can move), looked up in a
   post-to-hour index, of which it reads only its posts' parts;
3. re-chooses one row per post (greatest counters) over those hours' current
   rows plus the batch, which is order-free and idempotent, and saves the result,
   so that a batch stopped while it replaces hours can finish from there;
4. rewrites only those hour partitions of the post table, the four dimensions
   and the three facts (dynamic partition overwrite), and empties touched
   hours that no longer hold rows;
5. adds its posts to the index. This comes last: a batch that stopped halfway
   and runs again still finds the hours that its posts left.

Untouched hours are never rewritten, late posts simply touch an older hour, and
replaying a batch reproduces the same partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from pulseline.operators.dimensions import DIMENSION_BUILDERS, counters_as_int
from pulseline.operators.facts import ENGAGEMENT_GROUP, facts_from_posts
from pulseline.operators.landing import greatest_per_key
from pulseline.plans import warehouse as wh
from pulseline.plans.facts_build import FACT_TABLES
from pulseline.schemas import COUNTERS, HOUR_KEY, LANDING, LANDING_COLUMNS, LANDING_TEXT
from pulseline.session import ensure_checkpoint_dir
from pulseline.streaming.places import add_places, holds, hours_of
from pulseline.streaming.sinks import BATCH_COLUMN, drain, path_exists, write_batch

POSTS_TABLE = "posts_latest"


def _types(df: DataFrame) -> str:
    return ", ".join(f"`{n}` {t.upper()}" for n, t in df.dtypes if n not in HOUR_KEY)


def _create_partitioned(spark: SparkSession, table: str, like: DataFrame) -> None:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_types(like)}, year INT, month INT, day INT, hour INT) "
        f"USING parquet PARTITIONED BY (year, month, day, hour)"
    )


def _tables(database: str):
    names = [POSTS_TABLE, *DIMENSION_BUILDERS, *FACT_TABLES]
    return {n: f"`{database}`.`{n}`" for n in names}


def _shapes(spark: SparkSession):
    empty = spark.createDataFrame([], LANDING)
    detail, hourly, located = facts_from_posts(empty)
    shapes = {POSTS_TABLE: empty}
    shapes.update({n: build(empty) for n, build in DIMENSION_BUILDERS.items()})
    shapes.update(dict(zip(FACT_TABLES, (detail, hourly, located))))
    return shapes


def create_keyed_table(spark: SparkSession, table: str, like: DataFrame) -> None:
    """An hour-partitioned table shaped like ``like`` (which carries the hour
    parts), for ``upsert_by_hour``."""
    _create_partitioned(spark, table, like)


def create_posts_table(spark: SparkSession, table: str) -> None:
    """An hour-partitioned table of landing rows, one row per post."""
    _create_partitioned(spark, table, spark.createDataFrame([], LANDING))


def create_refresh_tables(spark: SparkSession, database: str) -> None:
    shapes = _shapes(spark)
    for name, table in _tables(database).items():
        _create_partitioned(spark, table, shapes[name])


def _hour_token(cols):
    """One text per hour partition, NULL parts included, e.g. '2025/6/3/-'."""
    return F.concat_ws("/", *[F.coalesce(c.cast("string"), F.lit("-")) for c in cols])


def in_hours(hours):
    """A flat IN over partition columns only, so it prunes partitions."""
    tokens = ["/".join("-" if h[c] is None else str(h[c]) for c in HOUR_KEY) for h in hours]
    return _hour_token([F.col(c) for c in HOUR_KEY]).isin(tokens)


# Name of the partition that holds NULL partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def replace_hours(spark: SparkSession, table: str, rows: DataFrame, hours) -> None:
    """Dynamic overwrite of the hours present in ``rows``. Of ``hours``, those that
    rows may have left, the ones absent from ``rows`` are dropped, the NULL hour included."""
    target = spark.table(table).schema
    ordered = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
    wh.by_hour(ordered).write.insertInto(table, overwrite=True)
    if not hours:
        return
    present = {tuple(r) for r in rows.select(*HOUR_KEY).distinct().collect()}
    for h in hours:
        key = tuple(h[c] for c in HOUR_KEY)
        if key in present:
            continue
        spec = ", ".join(f"{c}='{NULL_PARTITION}'" if v is None else f"{c}={v}" for c, v in zip(HOUR_KEY, key))
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({spec})")


def refresh_batch(batch: DataFrame, batch_id: int, database: str, root: str) -> None:
    """Apply one micro-batch of landing rows (INT counters) to the post table,
    dimensions and facts of ``database``; the archive and the post-to-hour
    index live under ``root``."""
    with_dynamic_overwrite(batch.sparkSession, lambda: _refresh(batch, batch_id, database, root))


def hours_in(rows: DataFrame) -> dict:
    return {tuple(h): h for h in rows.select(*HOUR_KEY).distinct().collect()}


def interrupted_rows(spark: SparkSession, index: str, batch_id: int, schema) -> DataFrame | None:
    """What a batch was writing when it was stopped, if it had begun to replace hours."""
    path = saved_rows(index, batch_id)
    if holds(spark, index, batch_id) or not path_exists(spark, f"{path}/_SUCCESS"):
        return None
    rows = spark.read.schema(StructType([*schema.fields, StructField(BATCH_COLUMN, IntegerType())])).parquet(path).where(F.col(BATCH_COLUMN) == batch_id).drop(BATCH_COLUMN)
    return None if rows.isEmpty() else rows


def saved_rows(index: str, batch_id: int) -> str:
    """Two folders take turns, so the rows of an unfinished batch stay until it is done."""
    return f"{index}_replacing/{batch_id % 2}"


def upsert_by_hour(batch: DataFrame, batch_id: int, table: str, index: str, key: str, combine, derive=None):
    """Merge rows into an hour-partitioned table that holds one row per ``key``.

    ``combine(rows)`` picks one row per key and must be idempotent (greatest
    by some order). Only the hours of the batch's rows and the hours those keys
    sat in before (from an index of keys and hours) are read and rewritten; hours
    left empty are dropped. ``derive(fresh, left)`` then updates what depends on
    those hours, of which ``left`` may have become empty, before the index learns
    the new places. The caller sets dynamic partition overwrite on the batch's session.

    The new rows of all these hours are written beside the index before the first
    hour is replaced. A batch that was stopped in between takes them from there when
    it runs again, so no row is lost."""
    spark = batch.sparkSession
    cols = spark.table(table).columns
    best = combine(batch.select(*cols)).persist()
    try:
        _upsert(best, batch_id, table, index, key, combine, derive)
    finally:
        best.unpersist()


def _upsert(best: DataFrame, batch_id: int, table: str, index: str, key: str, combine, derive) -> None:
    spark, cols, ids = best.sparkSession, best.columns, best.select(key)
    left = {tuple(h): h for h in hours_of(ids, index, key)}
    hours = hours_in(best) | left
    if not hours:
        return
    ensure_checkpoint_dir(spark)
    saved = interrupted_rows(spark, index, batch_id, best.schema)
    if saved is None:
        rows = combine(spark.table(table).where(in_hours(hours.values())).select(*cols).unionByName(best))
        path = saved_rows(index, batch_id)
        rows.withColumn(BATCH_COLUMN, F.lit(int(batch_id))).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
        fresh = spark.read.schema(rows.schema).parquet(path)
    else:
        # The table may lack rows of the hours that were being replaced.
        whole = hours_in(saved)
        others = [h for k, h in hours.items() if k not in whole]
        fresh = combine(spark.table(table).where(in_hours(others)).select(*cols).unionByName(saved).unionByName(best)).checkpoint()
        hours |= whole
        left = hours
    # An hour can only lose all its rows if a key of the batch sat there before.
    replace_hours(spark, table, fresh, left.values())
    if derive:
        derive(fresh, left.values())
    add_places(fresh.join(ids, key, "left_semi"), index, key, batch_id)


def apply_to_posts(batch: DataFrame, batch_id: int, posts_table: str, index: str, derive=None) -> None:
    """Merge landing rows into the hour-partitioned one-row-per-post table
    (greatest counters wins); ``derive`` as in ``upsert_by_hour``."""
    upsert_by_hour(
        batch.select(*LANDING_COLUMNS),
        batch_id,
        posts_table,
        index,
        "tweet_id",
        lambda rows: greatest_per_key(rows, "tweet_id", COUNTERS),
        derive,
    )


def _refresh(batch: DataFrame, batch_id: int, database: str, root: str) -> None:
    spark = batch.sparkSession
    tables = _tables(database)
    batch = batch.select(*LANDING_COLUMNS).persist()
    write_batch(wh.by_hour(batch), f"{root}/archive", batch_id, partition_by=HOUR_KEY)

    def derive(fresh: DataFrame, hours) -> None:
        outputs = {name: build(fresh) for name, build in DIMENSION_BUILDERS.items()}
        outputs.update(dict(zip(FACT_TABLES, facts_from_posts(fresh))))
        wh.run_together(
            (lambda n=name, df=df: replace_hours(spark, tables[n], df, hours)) for name, df in outputs.items()
        )

    apply_to_posts(batch, batch_id, tables[POSTS_TABLE], f"{root}/post_hours", derive)
    batch.unpersist()


def with_dynamic_overwrite(spark: SparkSession, action) -> None:
    """Run ``action`` with dynamic partition overwrite, restoring the
    session's own settings after. Inside ``foreachBatch`` pass the batch's own
    session (``batch.sparkSession``): writes there do not see the outer one.

    Adaptive execution is on as well. A stream turns it off for its own plan, but
    here it keeps tasks and files at an even size, whatever the batch holds."""
    settings = {"spark.sql.sources.partitionOverwriteMode": "dynamic", "spark.sql.adaptive.enabled": "true"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        action()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def landing_stream(spark: SparkSession, archive_source: str, capture_source: str, max_files_per_trigger=None) -> DataFrame:
    """Landed rows as one stream: archive rows and latest-capture rows (text
    counters read as integers)."""

    def reader(schema):
        r = spark.readStream.schema(schema)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return r

    archive = reader(LANDING).parquet(archive_source)
    capture = counters_as_int(reader(LANDING_TEXT).parquet(capture_source))
    return archive.select(*LANDING_COLUMNS).unionByName(capture.select(*LANDING_COLUMNS))


def incremental_fact_refresh(spark: SparkSession, stream: DataFrame, database: str, root: str, available_now=True) -> DataFrame:
    """Run the refresh over ``stream`` and return the hourly engagement fact."""
    wh.create_database(spark, database, f"{root}/tables")
    create_refresh_tables(spark, database)
    writer = stream.writeStream.foreachBatch(lambda df, i: refresh_batch(df, i, database, root)).option(
        "checkpointLocation", f"{root}/checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 seconds")
    drain(writer.start())
    hourly = spark.table(f"`{database}`.`{FACT_TABLES[1]}`")
    return hourly.select(*ENGAGEMENT_GROUP, "like_count", "retweet_count")
