"""Write jobs over a tables folder. Each run writes into its own new folder
and database (under the session's shared work folder unless the caller names
one) and returns what it wrote, read back from storage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseline.functions import read_counter_text
from pulseline.operators.dimensions import counters_as_int
from pulseline.operators.history import author_history
from pulseline.operators.landing import latest_capture_per_post
from pulseline.operators.posts import landing_from_pages
from pulseline.plans import archive
from pulseline.plans import warehouse as wh
from pulseline.plans.facts_build import build_engagement_facts as _build_facts
from pulseline.plans.merge import merge_capture
from pulseline.schemas import COUNTERS, DIMENSIONS, HOUR_KEY, LANDING_COLUMNS
from pulseline.session import fresh_database, fresh_dir, work_root
from pulseline.sources import read_search_responses, read_table
from pulseline.sources.tables import table_path


def _database(spark: SparkSession, database, label: str) -> str:
    db = database or fresh_database(label)
    wh.create_database(spark, db, f"{work_root(spark)}/databases/{db}")
    return db


def append_partitioned_archive(spark: SparkSession, tables_dir: str, out_dir=None) -> DataFrame:
    """Append the landing archive to an hourly archive folder in two writes
    (posts whose id ends in an even digit, then the rest) and read it back."""
    rows = read_table(spark, tables_dir, "landing_archive")
    path = out_dir or fresh_dir(spark, "archive")
    even = F.coalesce(F.substring("tweet_id", -1, 1).isin("0", "2", "4", "6", "8"), F.lit(False))
    wh.append_partitioned_parquet(rows.where(even), path)
    wh.append_partitioned_parquet(rows.where(~even), path)
    return wh.read_partitioned_parquet(spark, path)


def compact_hourly_archive(spark: SparkSession, tables_dir: str, database=None, appends=3) -> DataFrame:
    """Land the archive's rows in several appends, so that each hour holds several
    files, then compact it and read it back."""
    db = _database(spark, database, "archive")
    view = archive.create_archive(spark, db)
    rows = read_table(spark, tables_dir, "landing_archive")
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(appends))
    for i in range(appends):
        archive.append_to_archive(rows.where(part == i), view)
    archive.compact_archive(spark, db, view)
    return spark.table(view)


def overwrite_landing_table(spark: SparkSession, tables_dir: str, database=None) -> DataFrame:
    """Fill a landing table with the latest capture, then replace every row
    with the landing archive; counters are stored as text."""
    db = _database(spark, database, "landing")
    table = f"`{db}`.`landing_table`"
    wh.create_landing_table(spark, table)
    wh.overwrite_landing_table(read_table(spark, tables_dir, "landing_capture"), table)
    wh.overwrite_landing_table(wh.counters_as_text(read_table(spark, tables_dir, "landing_archive")), table)
    return spark.table(table)


def _partition_report(spark: SparkSession, db: str) -> DataFrame:
    parts = []
    for name in DIMENSIONS:
        t = spark.table(f"`{db}`.`{name}`")
        if name == "metrics_raw":
            nulls = F.count_if(F.greatest(*[F.col(c).isNull() for c in COUNTERS]))
        else:
            nulls = F.lit(0).cast("long")
        parts.append(
            t.groupBy(*HOUR_KEY).agg(F.count(F.lit(1)).alias("rows"), nulls.alias("null_counters"))
            .select(F.lit(name).alias("table_name"), *HOUR_KEY, "rows", "null_counters")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_hourly_dimensions(spark: SparkSession, tables_dir: str, database=None) -> DataFrame:
    """Append the latest capture into the four hour-partitioned dimensions and
    report rows (and rows with a NULL counter, for metrics) per partition."""
    db = _database(spark, database, "dimension")
    wh.create_dimension_tables(spark, db)
    wh.load_dimensions(read_table(spark, tables_dir, "landing_capture"), db)
    return _partition_report(spark, db)


def build_engagement_facts(spark: SparkSession, tables_dir: str, database=None) -> DataFrame:
    """Replace the three fact tables from the landing archive taken as the four
    dimensions; return the hourly job-alert engagement fact."""
    db = database or fresh_database("facts")
    wh.create_database(spark, db, f"{work_root(spark)}/databases/{db}")
    return _build_facts(spark, read_table(spark, tables_dir, "landing_archive"), db)


def author_history_dimension(spark: SparkSession, tables_dir: str, database=None) -> DataFrame:
    """Write the versions of each author's display name and verified flag as a
    dimension table, replacing the one before, and return it."""
    table = f"`{_database(spark, database, 'dimension')}`.`author_history`"
    wh.overwrite_fact_table(author_history(read_table(spark, tables_dir, "search_pages")), table)
    return spark.table(table)


def numbered_rows(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows of a Parquet table with ``row_number``, their 1-based position in
    file order (files by path, rows by index within the file). Positions come
    from per-file counts, so numbering needs no single-partition sort."""
    df = spark.read.schema(schema).parquet(path).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_idx")
    )
    per_file = df.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_file", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    return df.join(offsets, "_file").select(
        (F.col("_off") + F.col("_idx") + 1).cast("long").alias("row_number"), *schema.fieldNames()
    )


def quarantine_counters(rows: DataFrame) -> DataFrame:
    """One row per text counter that is present but does not read as INT."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in COUNTERS]))
    return (
        rows.select("row_number", "tweet_id", cells.alias("c"))
        .select("row_number", "tweet_id", "c.column_name", "c.raw_value")
        .where(F.col("raw_value").isNotNull() & read_counter_text("raw_value").isNull())
    )


def capture_counter_quarantine(spark: SparkSession, tables_dir: str, database=None) -> DataFrame:
    """Quarantine latest-capture counters that are not integers into their own
    table, load the metrics dimension as usual, and return the quarantine."""
    from pulseline.sources.tables import KNOWN

    db = _database(spark, database, "quality")
    rows = numbered_rows(spark, table_path(tables_dir, "landing_capture"), KNOWN["landing_capture"])
    wh.overwrite_fact_table(quarantine_counters(rows), f"`{db}`.`counter_quarantine`")
    wh.create_dimension_tables(spark, db)
    from pulseline.operators.dimensions import dim_metrics

    wh.insert_dynamic_partitions(dim_metrics(read_table(spark, tables_dir, "landing_capture")), f"`{db}`.`metrics_raw`")
    return spark.table(f"`{db}`.`counter_quarantine`").select("row_number", "tweet_id", "column_name", "raw_value")


STATE_BUCKETS = 16


def merge_capture_into_latest(spark: SparkSession, tables_dir: str, database=None, buckets=STATE_BUCKETS) -> DataFrame:
    """Upsert the latest capture into the one-row-per-post state and save the
    result as a table bucketed by tweet_id, so later merges and joins on the
    key read it without a shuffle. The archive is only read."""
    db = _database(spark, database, "state")
    state = latest_capture_per_post(read_table(spark, tables_dir, "landing_archive"))
    capture = counters_as_int(read_table(spark, tables_dir, "landing_capture"))
    merged = merge_capture(state, capture)
    table = f"`{db}`.`posts_latest`"
    merged.write.format("parquet").mode("overwrite").bucketBy(buckets, "tweet_id").sortBy("tweet_id").saveAsTable(table)
    return spark.table(table)


def ingest_saved_search_pages(spark: SparkSession, tables_dir: str, out_dir=None, database=None) -> DataFrame:
    """Saved pages to landing rows: append them to the hourly archive, replace
    the landing table (counters as text), write author rejects, and return the
    landing table read back with INT counters."""
    return ingest_pages(read_table(spark, tables_dir, "search_pages"), out_dir, database)


def ingest_saved_responses(spark: SparkSession, path: str, out_dir=None, database=None, multi_line=False) -> DataFrame:
    """As ``ingest_saved_search_pages``, from search responses saved as JSON text.
    What is no response goes to the table ``response_rejects``, with the reason."""
    pages, rejects = read_search_responses(spark, path, multi_line)
    db = _database(spark, database, "landing")
    wh.overwrite_fact_table(rejects, f"`{db}`.`response_rejects`")
    return ingest_pages(pages, out_dir, db)


def ingest_pages(pages: DataFrame, out_dir=None, database=None) -> DataFrame:
    """Land the posts of search pages: landing table, archive and rejects. The
    archive takes its rows from the landing table, so pages are read for them once."""
    spark = pages.sparkSession
    rows, rejects = landing_from_pages(pages)
    root = out_dir or fresh_dir(spark, "ingest")
    db = _database(spark, database, "landing")
    table = f"`{db}`.`landing_table`"
    wh.create_landing_table(spark, table)
    wh.overwrite_landing_table(wh.counters_as_text(rows), table)
    landed = counters_as_int(spark.table(table)).select(*LANDING_COLUMNS)
    wh.append_partitioned_parquet(landed, f"{root}/archive")
    wh.overwrite_fact_table(rejects, f"`{db}`.`page_rejects`")
    return landed
