"""Parquet tables by name under a folder: ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseline import schemas
from pulseline.sources.wire import REJECT_CUT_OFF, REJECT_INVALID, REJECT_LEFTOVER, cut_lines, is_one_record

# Fixed schemas of the engine's own inputs; other tables are read as stored.
KNOWN = {
    "search_pages": schemas.SEARCH_PAGE,
    "wire_lines": schemas.WIRE_LINE,
    "landing_archive": schemas.LANDING,
    "landing_capture": schemas.LANDING_TEXT,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read with the table's fixed schema, so a malformed file fails fast
    instead of silently changing types."""
    reader = spark.read
    if name in KNOWN:
        reader = reader.schema(KNOWN[name])
    return reader.parquet(table_path(folder, name))


def stream_path(folder: str, name: str) -> str:
    """Path for a file-stream source over a table: a glob, so the table may be
    one Parquet file or a folder of them (a stream source cannot take a single
    plain file path)."""
    return table_path(folder, name) + "*"


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger=None) -> DataFrame:
    """Streaming read of a table's files with its fixed schema."""
    reader = spark.readStream.schema(KNOWN[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(folder, name))


def read_search_responses(spark: SparkSession, path: str, multi_line=False):
    """Saved search responses stored as JSON, one response per line, or one per
    file with ``multi_line``.

    Returns ``(pages, rejects)``: the pages in the fixed nested schema, where
    unused fields are ignored and missing ones are NULL; and each text that is not
    one whole response, as ``source_file``, ``response`` and ``reason``. Blank lines
    are skipped."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.SEARCH_PAGE.fields)
    texts = spark.read.text(path, wholetext=multi_line).where(F.trim("value") != "")
    cut = cut_lines(texts.select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("response")), "response", ("source_file", "response"))
    page = F.from_json("response", f"{fields}, `_corrupt_record` string", {"mode": "PERMISSIVE"})
    wrong = F.when(F.size("records") == 0, F.lit(REJECT_CUT_OFF)).when(~is_one_record(), F.lit(REJECT_LEFTOVER))
    read = cut.select("source_file", "response", wrong.alias("_wrong"), F.explode(F.array(page)).alias("_page"))
    reason = F.coalesce("_wrong", F.when(F.col("_page._corrupt_record").isNotNull(), F.lit(REJECT_INVALID)))
    pages = read.where(reason.isNull()).select(*[F.col(f"_page.{f.name}") for f in schemas.SEARCH_PAGE.fields])
    return pages, read.where(reason.isNotNull()).select("source_file", "response", reason.alias("reason"))


def read_catalog_table(spark: SparkSession, name: str, cols=None) -> DataFrame:
    """A catalog table, whole or narrowed to ``cols``."""
    df = spark.table(name)
    return df.select(*cols) if cols else df


def stream_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines arriving as files in a folder, as a stream of ``value``
    with the file they came from and its modification time as ``received_at``."""
    lines = spark.readStream.text(path)
    return lines.select(
        F.col("value").cast("string").alias("value"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )
