"""The hourly archive as a view over its current version.

Every run that lands posts leaves more small files in each hour's partition.
Compaction writes the rows into a new version, a table of its own, and then lets
the view name that table. Readers see the old rows or the new ones, never a part,
and a run that stops halfway changes nothing that they see. The version before
stays for queries that still read it; its owner drops it."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from pulseline.plans import warehouse as wh
from pulseline.schemas import LANDING

CURRENT = "archive.table"  # the view's property that names its table


def _show(spark: SparkSession, view: str, table: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('{CURRENT}' = '{table}') AS SELECT * FROM {table}")


def _new_version(spark: SparkSession, database: str) -> str:
    table = f"`{database}`.`archive_{uuid.uuid4().hex[:12]}`"
    spark.sql(f"CREATE TABLE {table} ({wh.columns_ddl(LANDING)}) USING parquet PARTITIONED BY (year, month, day, hour)")
    return table


def create_archive(spark: SparkSession, database: str) -> str:
    """An empty archive in ``database``; returns the name of its view."""
    view = f"`{database}`.`archive`"
    _show(spark, view, _new_version(spark, database))
    return view


def current_version(spark: SparkSession, view: str) -> str:
    """The table that holds the archive's rows."""
    return spark.sql(f"SHOW TBLPROPERTIES {view} ('{CURRENT}')").first()["value"]


def append_to_archive(rows: DataFrame, view: str) -> None:
    wh.insert_dynamic_partitions(rows, current_version(rows.sparkSession, view))


def compact_archive(spark: SparkSession, database: str, view: str) -> str:
    """Write each hour's rows into few files, without rows that are equal in every
    column, and switch the archive to them. Appends must wait until it ends.
    Returns the table of the version before, which nothing but running queries
    reads any more."""
    before = current_version(spark, view)
    table = _new_version(spark, database)
    wh.insert_dynamic_partitions(spark.table(before).distinct(), table)
    _show(spark, view, table)
    return before
