"""An index of the hours in which each key's rows sit, for streams that replace
whole hours of a table.

Every batch adds a folder with its keys. Sixteen such folders are merged into one,
as are sixteen merged ones, and so on up to a million batches. A merged folder is split
by hash of the key, into more parts the more batches it holds, so a lookup opens
few folders and reads only its keys' parts of them. Nothing is changed in place: a
merged folder counts once it is complete, and until then its parts do."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseline.schemas import HOUR_KEY
from pulseline.streaming.sinks import children, key_bucket, path_exists

GROUP, LEVELS = 16, 5
ROWS = "rows"


def parts_at(level: int) -> int:
    """Into how many parts a folder of ``GROUP ** level`` batches is split."""
    return GROUP ** min(level, 3)


def folder(index: str, batch_id: int, level: int) -> str:
    """Where the batch's group of ``GROUP ** level`` batches lies."""
    return "/".join([index, *[str(batch_id // GROUP**k) for k in range(LEVELS, level - 1, -1)]])


def holds(spark: SparkSession, index: str, batch_id: int) -> bool:
    """Whether the batch has been added."""
    return path_exists(spark, f"{folder(index, batch_id, 0)}/{ROWS}/_SUCCESS")


def complete(spark: SparkSession, path: str, level: int) -> list[tuple[int, str]]:
    """The largest complete folders at or under ``path``, each with its level."""
    if level <= LEVELS and path_exists(spark, f"{path}/{ROWS}/_SUCCESS"):
        return [(level, f"{path}/{ROWS}")]
    if not level:
        return []
    return [found for name in children(spark, path) if name != ROWS for found in complete(spark, f"{path}/{name}", level - 1)]


def read(spark: SparkSession, found: list[tuple[int, str]], key: str, kind: str, keys: DataFrame | None = None) -> DataFrame:
    """The rows of ``found`` folders; with ``keys``, only of the parts they are in."""
    schema = f"{key} {kind}, " + ", ".join(f"{c} int" for c in HOUR_KEY)
    rows = spark.createDataFrame([], schema)
    wanted = [] if keys is None else [r[0] for r in keys.select(key_bucket(key, parts_at(LEVELS))).distinct().collect()]
    for level, path in found:
        some = spark.read.schema(f"{schema}, part int").parquet(path)
        if keys is not None:
            some = some.where(F.col("part").isin(sorted({p % parts_at(level) for p in wanted})))
        rows = rows.unionByName(some.drop("part"))
    return rows


def hours_of(keys: DataFrame, index: str, key: str) -> list:
    """The distinct hours in which any of ``keys`` sits or sat."""
    spark = keys.sparkSession
    found = complete(spark, index, LEVELS + 1)
    if not found:
        return []
    rows = read(spark, found, key, keys.schema[key].dataType.simpleString(), keys)
    return rows.join(keys, rows[key].eqNullSafe(keys[key]), "left_semi").select(*HOUR_KEY).distinct().collect()


def add_places(rows: DataFrame, index: str, key: str, batch_id: int) -> None:
    """Add a batch's keys and hours, and merge the groups that it completes."""
    spark = rows.sparkSession

    def write(df: DataFrame, level: int) -> None:
        parted = df.select(key, *HOUR_KEY).distinct().withColumn("part", key_bucket(key, parts_at(level)))
        if level:
            parted = parted.hint("rebalance", "part")
        parted.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("part").parquet(f"{folder(index, batch_id, level)}/{ROWS}")

    write(rows, 0)
    for level in range(1, LEVELS + 1):
        if (batch_id + 1) % GROUP**level == 0:
            inside = [f for name in children(spark, folder(index, batch_id, level)) if name != ROWS for f in complete(spark, f"{folder(index, batch_id, level)}/{name}", level - 1)]
            write(read(spark, inside, key, rows.schema[key].dataType.simpleString()), level)
