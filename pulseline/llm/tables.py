"""Intermediate tables of the corpus operators."""

from pyspark.sql import DataFrame, SparkSession

from pulseline.session import fresh_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows, written to the shared work folder and read from there. This cuts
    the lineage, and a lost executor costs only the tasks it had. The shuffle files
    of the write go as soon as it ends, since nothing reads them again."""
    return written_to(df, fresh_dir(df.sparkSession, label))


def written_to(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """A new folder for the intermediate tables of one job. Tables can be dropped
    as soon as nothing reads them any more; the rest goes when the block ends."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.root = spark, fresh_dir(spark, label)

    def __enter__(self):
        return self

    def __exit__(self, *_):
        self.delete(self.root)

    def written(self, df: DataFrame, name: str) -> DataFrame:
        return written_to(df, f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        for name in names:
            self.delete(f"{self.root}/{name}")

    def delete(self, path: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
