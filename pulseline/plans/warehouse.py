"""Warehouse tables and sinks.

Tables are Parquet tables in Spark's catalog. Dimensions are partitioned by the
UTC hour parts; writes into them group rows by partition first (a rebalance,
which adaptive execution splits further for a hot hour) so each hour gets a
few well-sized files instead of one file per task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseline.operators.dimensions import DIMENSION_BUILDERS
from pulseline.schemas import COUNTERS, DIMENSIONS, HOUR_KEY, LANDING, LANDING_TEXT

_HOUR_DDL = "year INT, month INT, day INT, hour INT"


def columns_ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def _dim_ddl(name: str) -> str:
    types = {f.name: f.dataType.simpleString().upper() for f in LANDING.fields}
    return ", ".join(f"`{c}` {types[c]}" for c in DIMENSIONS[name])


def create_database(spark: SparkSession, database: str, location=None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def create_landing_table(spark: SparkSession, table: str) -> None:
    """The landing table: latest capture, counters stored as text."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl(LANDING_TEXT)}) USING parquet")


def create_dimension_tables(spark: SparkSession, database: str) -> None:
    for name in DIMENSIONS:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({_dim_ddl(name)}, {_HOUR_DDL}) "
            f"USING parquet PARTITIONED BY (year, month, day, hour)"
        )


def create_warehouse_tables(spark: SparkSession, landing_db: str, dimension_db: str, facts_db: str, root=None) -> None:
    """Idempotently creates the three databases, the landing table and the four
    hour-partitioned dimensions."""
    create_database(spark, landing_db, f"{root}/{landing_db}" if root else None)
    create_database(spark, dimension_db, f"{root}/{dimension_db}" if root else None)
    create_database(spark, facts_db, f"{root}/{facts_db}" if root else None)
    create_landing_table(spark, f"`{landing_db}`.`landing_table`")
    create_dimension_tables(spark, dimension_db)


def by_hour(df: DataFrame) -> DataFrame:
    """Group rows by hour partition before a partitioned write."""
    return df.hint("rebalance", *HOUR_KEY)


def append_partitioned_parquet(df: DataFrame, path: str) -> None:
    """Append rows under ``year=/month=/day=/hour=`` folders, keeping what the
    folder already holds; NULL parts land in the default partition."""
    by_hour(df).write.mode("append").partitionBy(*HOUR_KEY).parquet(path)


def read_partitioned_parquet(spark: SparkSession, path: str, schema=LANDING) -> DataFrame:
    """Read an hour-partitioned folder back with a fixed schema; hour parts
    come from the folder names."""
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*schema.fieldNames())


def counters_as_text(df: DataFrame) -> DataFrame:
    """INT counters as decimal text ('-' for negatives), NULL kept."""
    return df.select(*[F.col(c).cast("string").alias(c) if c in COUNTERS else F.col(c) for c in df.columns])


def overwrite_landing_table(df: DataFrame, table: str) -> None:
    """Replace every row of an existing table in one write, keeping its schema;
    columns are matched by name and cast to the table's types."""
    spark = df.sparkSession
    target = spark.table(table).schema
    rows = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
    rows.write.insertInto(table, overwrite=True)


def insert_dynamic_partitions(df: DataFrame, table: str) -> None:
    """Append rows to a partitioned table, each into the partition named by its
    hour parts; duplicates are kept."""
    spark = df.sparkSession
    target = spark.table(table).schema
    rows = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
    by_hour(rows).write.insertInto(table)


def run_together(actions) -> None:
    """Run independent writes as concurrent Spark jobs (the scheduler shares
    the executors between them); waits for all, then re-raises the first
    failure."""
    from concurrent.futures import ThreadPoolExecutor

    actions = list(actions)
    if len(actions) <= 1:
        for act in actions:
            act()
        return
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(act) for act in actions]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]


def load_dimensions(landing: DataFrame, database: str) -> None:
    """Append landed rows once into each of the four dimensions; the four
    appends read the same input and run as concurrent jobs."""
    run_together(
        (lambda b=build, n=name: insert_dynamic_partitions(b(landing), f"`{database}`.`{n}`"))
        for name, build in DIMENSION_BUILDERS.items()
    )


def overwrite_fact_table(df: DataFrame, table: str, partition_by=()) -> None:
    """Create or replace a managed Parquet table, schema included."""
    w = df.write.format("parquet").mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(table)
