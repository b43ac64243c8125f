"""Streaming jobs over the wire-line table.

Each job reads ``wire_lines`` with its fixed schema as a file stream, keeps
its progress in a checkpoint folder, and, when run with ``available_now``,
processes what has arrived and stops; run again with the same folders it picks
up where it stopped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseline.functions import hour_index, metrics_by_name, parse_instant
from pulseline.functions.timeparts import MICROS_PER_HOUR
from pulseline.operators.landing import greatest_per_key, landing_from_wire
from pulseline.operators.wire_reports import ARRIVAL, first_deliveries
from pulseline.plans import warehouse as wh
from pulseline.schemas import COUNTERS, LANDING, LANDING_COLUMNS, WIRE_LINE
from pulseline.session import fresh_database, fresh_dir, work_root
from pulseline.sources.tables import stream_path, stream_text_lines
from pulseline.sources.wire import cut_lines, parse_json_records, records_of, split_concatenated_json
from pulseline.streaming.sinks import BATCH_COLUMN, drain, path_exists, upsert_by_key, write_batch


def wire_stream(spark: SparkSession, source: str, max_files_per_trigger=None) -> DataFrame:
    """Wire lines as a stream from a Parquet file or folder."""
    reader = spark.readStream.schema(WIRE_LINE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _start(writer, checkpoint: str, available_now: bool, processing_time: str):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time)


def stream_lines_to_table(spark: SparkSession, source: str, table: str, checkpoint: str, processing_time="2 seconds", max_files_per_trigger=None) -> DataFrame:
    """Append raw lines, unchanged, to a catalog table every ``processing_time``;
    the file sink's commit log makes the table exactly-once across restarts."""
    lines = wire_stream(spark, source, max_files_per_trigger)
    q = (
        lines.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=processing_time)
        .toTable(table)
    )
    drain(q)
    return spark.table(table)


def _parse_lines(lines: DataFrame):
    records, leftovers = split_concatenated_json(lines, keep=("line_id", "received_at"))
    parsed, bad = parse_json_records(records, keep=("line_id", "received_at", "position"))
    return parsed, leftovers, bad


def ingest_wire_stream(spark: SparkSession, source: str, root: str, landing_table: str, available_now=True, max_files_per_trigger=None) -> DataFrame:
    """Stream wire lines from Parquet files into landing rows."""
    return ingest_lines(wire_stream(spark, source, max_files_per_trigger), root, landing_table, available_now)


def ingest_text_lines(spark: SparkSession, folder: str, root: str, landing_table: str, available_now=True) -> DataFrame:
    """Stream wire lines from plain text files into landing rows. A hash of the
    file's path and the line stands for the missing ``line_id``."""
    lines = stream_text_lines(spark, folder).withColumn("line_id", F.xxhash64("source_file", "value"))
    return ingest_lines(lines, root, landing_table, available_now)


def ingest_lines(lines: DataFrame, root: str, landing_table: str, available_now=True) -> DataFrame:
    """Stream lines (``line_id``, ``received_at``, ``value``) into landing rows.

    Per micro-batch: split and parse once, append landing rows to the hourly
    archive ``<root>/archive`` and rejects to ``<root>/rejects`` (each batch in
    its own ``ingest_batch`` sub-partition, so a replay rewrites instead of
    duplicating). When the input is used up, the landing table is replaced with
    the rows that this run landed; without new rows it stays as it is. Returns
    every row that the stream has landed so far, with INT counters."""
    archive, rejects_path = f"{root}/archive", f"{root}/rejects"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # Cutting lines takes most of the time, and landing rows and rejects both need it.
        cut = cut_lines(batch, keep=ARRIVAL).persist()
        records, leftovers = records_of(cut, ARRIVAL)
        parsed, bad = parse_json_records(records, keep=(*ARRIVAL, "position"))
        rows = landing_from_wire(parsed)
        write_batch(wh.by_hour(rows), archive, batch_id, partition_by=("year", "month", "day", "hour"))
        rejects = leftovers.select(
            "line_id", F.lit(None).cast("int").alias("position"), F.lit("leftover_text").alias("reason"), F.col("leftover").alias("text")
        ).unionByName(bad.select("line_id", "position", "reason", F.col("record").alias("text")))
        write_batch(rejects, rejects_path, batch_id)
        cut.unpersist()

    spark = lines.sparkSession
    q = _start(lines.writeStream.foreachBatch(each_batch), f"{root}/checkpoint", available_now, "2 seconds").start()
    drain(q)
    wh.create_landing_table(spark, landing_table)
    handle_new_batches(
        spark, archive, f"{root}/published", lambda rows: wh.overwrite_landing_table(wh.counters_as_text(rows), landing_table)
    )
    return read_archive(spark, archive)


def read_archive(spark: SparkSession, archive: str, after=-1) -> DataFrame:
    """Landing rows of a batch-partitioned archive folder, from the batches
    numbered above ``after``."""
    schema = T.StructType(LANDING.fields + [T.StructField(BATCH_COLUMN, T.IntegerType())])
    rows = spark.read.schema(schema).option("basePath", archive).parquet(archive)
    return rows.where(F.col(BATCH_COLUMN) > after).select(*LANDING_COLUMNS)


def handle_new_batches(spark: SparkSession, archive: str, mark: str, action) -> None:
    """Run ``action(rows)`` on the archive rows of all batches since the last
    call that succeeded, which the small table ``mark`` remembers. After a
    failure the same batches come again, so the action must be repeatable."""
    done = -1
    if path_exists(spark, mark):
        done = spark.read.schema("batch int").parquet(mark).agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]
    if not path_exists(spark, archive):
        return
    ids = spark.read.schema(f"{BATCH_COLUMN} int").option("basePath", archive).parquet(archive)
    newest = ids.where(F.col(BATCH_COLUMN) > done).agg(F.max(BATCH_COLUMN)).first()[0]
    if newest is not None:
        action(read_archive(spark, archive, done))
        spark.range(1).select(F.lit(newest).cast("int").alias("batch")).write.mode("append").parquet(mark)


def streaming_dedup_posts(spark: SparkSession, source: str, root: str, table=None, available_now=True, max_files_per_trigger=None) -> DataFrame:
    """First delivery of every post and how often it was delivered.

    A streaming aggregate keeps, per tweet_id, the smallest (arrival, line,
    position) and the delivery count in the checkpointed state store. Each
    micro-batch upserts the posts it changed into a table partitioned by the
    hour of first arrival, rewriting only the hours those posts are in."""
    from pulseline.functions import hour_parts
    from pulseline.streaming.refresh import create_keyed_table, upsert_by_hour, with_dynamic_overwrite

    parsed, _, _ = _parse_lines(wire_stream(spark, source, max_files_per_trigger))
    agg = first_deliveries(parsed)
    target = table or f"`{_own_database(spark, 'dedup')}`.`first_delivery`"
    shaped = agg.select("*", *hour_parts(F.col("received_at")))
    create_keyed_table(spark, target, shaped)

    def combine(rows):
        return greatest_per_key(rows, "tweet_id", ["deliveries"])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("*", *hour_parts(F.col("received_at")))
        with_dynamic_overwrite(
            batch.sparkSession,
            lambda: upsert_by_hour(batch, batch_id, target, f"{root}/first_delivery_hours", "tweet_id", combine),
        )

    q = _start(agg.writeStream.outputMode("update").foreachBatch(each_batch), f"{root}/checkpoint", available_now, "2 seconds").start()
    drain(q)
    return spark.table(target).select("tweet_id", "line_id", "position", "received_at", "deliveries")


def _own_database(spark: SparkSession, label: str) -> str:
    db = fresh_database(label)
    wh.create_database(spark, db, f"{work_root(spark)}/databases/{db}")
    return db


def streaming_hourly_engagement_late_cutoff(spark: SparkSession, source: str, root: str, available_now=True, max_files_per_trigger=None, allowed_hours=2) -> DataFrame:
    """Per post hour: on-time records and their likes, and records dropped as
    late (arriving ``allowed_hours`` or more after the hour closed).

    The running totals live in the streaming state store and each micro-batch
    upserts the hours it changed; an hour's on-time figures are final once the
    stream has seen arrivals past its cut-off, and only its late count can grow
    afterwards."""
    parsed, _, _ = _parse_lines(wire_stream(spark, source, max_files_per_trigger))
    ts = parse_instant(F.col("created_at"))
    hour_start = F.timestamp_micros(hour_index(ts) * F.lit(MICROS_PER_HOUR))
    timed = parsed.select(
        hour_start.alias("hour_start"), "received_at", metrics_by_name("public_metrics")[2]
    ).where(F.col("hour_start").isNotNull())
    cutoff = F.col("hour_start") + F.make_dt_interval(F.lit(0), F.lit(allowed_hours + 1))
    on_time = F.col("received_at") < cutoff
    agg = timed.groupBy("hour_start").agg(
        F.count_if(on_time).alias("records"),
        F.sum(F.when(on_time, F.col("like_count"))).alias("likes"),
        F.count_if(~on_time).alias("late_dropped"),
    )
    table = f"{root}/hourly"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, table, "hour_start", lambda rows: greatest_per_key(rows, "hour_start", ["records", "late_dropped"]), 8)

    q = _start(agg.writeStream.outputMode("update").foreachBatch(each_batch), f"{root}/checkpoint", available_now, "2 seconds").start()
    drain(q)
    columns = "hour_start timestamp, records long, likes long, late_dropped long"
    if not path_exists(spark, table):  # no record has arrived yet
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(table).select("hour_start", "records", "likes", "late_dropped")


def streaming_latest_post_state(spark: SparkSession, source: str, root: str, table: str, available_now=True, max_files_per_trigger=None) -> DataFrame:
    """A table with one row per post holding its greatest landing row.

    The table is partitioned by the post's UTC hour. Each micro-batch rewrites
    only the hours its posts fall in (and the hours a re-captured post leaves,
    found through a post-to-hour index), so the cost of a
    batch follows its own posts, not the size of the state. Choosing the
    greatest row is order-free and idempotent: any split into batches, replay
    or restart gives the same table."""
    from pulseline.streaming.refresh import apply_to_posts, create_posts_table, with_dynamic_overwrite

    parsed, _, _ = _parse_lines(wire_stream(spark, source, max_files_per_trigger))
    rows = landing_from_wire(parsed)
    create_posts_table(spark, table)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        with_dynamic_overwrite(batch.sparkSession, lambda: apply_to_posts(batch, batch_id, table, f"{root}/post_hours"))

    q = _start(rows.writeStream.foreachBatch(each_batch), f"{root}/checkpoint", available_now, "2 seconds").start()
    drain(q)
    return spark.table(table).select(*LANDING_COLUMNS)


# -- jobs over a tables folder ----------------------------------------------------


def _source(tables_dir: str) -> str:
    return stream_path(tables_dir, "wire_lines")


def run_stream_lines_to_table(spark: SparkSession, tables_dir: str, table=None, checkpoint=None) -> DataFrame:
    db = fresh_database("stream")
    wh.create_database(spark, db, f"{work_root(spark)}/databases/{db}")
    target = table or f"`{db}`.`wire_lines_raw`"
    return stream_lines_to_table(spark, _source(tables_dir), target, checkpoint or fresh_dir(spark, "lines-checkpoint"))


def run_ingest_wire_stream(spark: SparkSession, tables_dir: str, root=None) -> DataFrame:
    db = fresh_database("landing")
    wh.create_database(spark, db, f"{work_root(spark)}/databases/{db}")
    return ingest_wire_stream(spark, _source(tables_dir), root or fresh_dir(spark, "wire-ingest"), f"`{db}`.`landing_table`")


def run_streaming_dedup_posts(spark: SparkSession, tables_dir: str, root=None) -> DataFrame:
    return streaming_dedup_posts(spark, _source(tables_dir), root or fresh_dir(spark, "dedup"))


def run_streaming_hourly_engagement_late_cutoff(spark: SparkSession, tables_dir: str, root=None) -> DataFrame:
    return streaming_hourly_engagement_late_cutoff(spark, _source(tables_dir), root or fresh_dir(spark, "late-cutoff"))


def run_streaming_latest_post_state(spark: SparkSession, tables_dir: str, root=None) -> DataFrame:
    db = fresh_database("state")
    wh.create_database(spark, db, f"{work_root(spark)}/databases/{db}")
    return streaming_latest_post_state(
        spark, _source(tables_dir), root or fresh_dir(spark, "latest-state"), f"`{db}`.`posts_latest`"
    )


def run_incremental_fact_refresh(spark: SparkSession, tables_dir: str, root=None) -> DataFrame:
    from pulseline.streaming.refresh import incremental_fact_refresh, landing_stream

    stream = landing_stream(spark, stream_path(tables_dir, "landing_archive"), stream_path(tables_dir, "landing_capture"))
    return incremental_fact_refresh(spark, stream, fresh_database("refresh"), root or fresh_dir(spark, "refresh"))


def run_scheduled_refresh_cycle(spark: SparkSession, tables_dir: str, root=None) -> DataFrame:
    from pulseline.streaming.cycle import scheduled_refresh_cycle

    return scheduled_refresh_cycle(
        spark,
        _source(tables_dir),
        root or fresh_dir(spark, "cycle"),
        fresh_database("landing"),
        fresh_database("dimension"),
        fresh_database("processed"),
    )
