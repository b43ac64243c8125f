"""Replay-safe foreachBatch sinks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseline.session import ensure_checkpoint_dir

BATCH_COLUMN = "ingest_batch"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by=()) -> None:
    """Write one micro-batch under its own ``ingest_batch`` partition with
    dynamic partition overwrite: a replayed batch replaces its earlier output
    instead of appending a second copy."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COLUMN)
        .parquet(path)
    )


def path_exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def children(spark, path: str) -> list[str]:
    """Names of what lies in the folder ``path``; none if there is no such folder."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(p)]


def key_bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def upsert_by_key(batch: DataFrame, path: str, key: str, combine, buckets: int) -> None:
    """Merge a micro-batch into a Parquet table keyed by ``key``.

    The table is partitioned by a hash bucket of the key; only the buckets the
    batch touches are read, combined with the batch by ``combine(rows)`` (which
    must return one row per key and be idempotent), checkpointed to cut the
    read-then-overwrite cycle, and written back with dynamic partition
    overwrite. Untouched buckets are never rewritten."""
    spark = batch.sparkSession
    staged = batch.withColumn("_bucket", key_bucket(key, buckets))
    touched = [r[0] for r in staged.select("_bucket").distinct().collect()]
    if not touched:
        return
    if path_exists(spark, path):
        current = spark.read.parquet(path).where(F.col("_bucket").isin(touched))
        staged = staged.unionByName(current.select(*staged.columns))
    merged = combine(staged.drop("_bucket")).withColumn("_bucket", key_bucket(key, buckets))
    ensure_checkpoint_dir(spark)
    merged = merged.checkpoint(eager=True)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_bucket").parquet(path)


def drain(query: StreamingQuery) -> None:
    """Wait until the query has used up its input, then stop it; re-raise the
    query's own failure if it had one."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
