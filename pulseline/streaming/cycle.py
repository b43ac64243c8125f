"""One full refresh, step by step: create tables, ingest new wire lines,
load the dimensions, build the facts. A failed step stops the cycle; the
outputs of earlier steps stay as they are.

The cycle is meant to run every few minutes over the same folders. Each landed
row enters the dimensions once, however often a step fails and runs again."""

from pyspark.sql import DataFrame, SparkSession

from pulseline.plans import warehouse as wh
from pulseline.plans.facts_build import build_facts_from_tables
from pulseline.schemas import HOUR_KEY
from pulseline.operators.dimensions import DIMENSION_BUILDERS
from pulseline.streaming.jobs import handle_new_batches, ingest_wire_stream, read_archive
from pulseline.streaming.refresh import in_hours, replace_hours, with_dynamic_overwrite


class RefreshStepFailed(RuntimeError):
    """Raised with the name of the step that failed; earlier steps completed."""

    def __init__(self, step: str, completed, cause: BaseException):
        super().__init__(f"refresh step '{step}' failed after {list(completed)}: {cause}")
        self.step = step
        self.completed = list(completed)


def load_landed_rows(spark: SparkSession, archive: str, mark: str, database: str) -> None:
    """Bring newly archived rows into the dimensions by rewriting the hours that
    they fall in from the archive, which gives the same rows when repeated."""

    def load(new: DataFrame) -> None:
        hours = new.select(*HOUR_KEY).distinct().collect()
        rows = read_archive(spark, archive).where(in_hours(hours))
        # Archived rows stay in their hours, so none of these hours can have become empty.
        wh.run_together(
            (lambda n=name, b=build: replace_hours(spark, f"`{database}`.`{n}`", b(rows), []))
            for name, build in DIMENSION_BUILDERS.items()
        )

    with_dynamic_overwrite(spark, lambda: handle_new_batches(spark, archive, mark, load))


def scheduled_refresh_cycle(spark: SparkSession, source: str, root: str, landing_db: str, dimension_db: str, facts_db: str) -> DataFrame:
    """Run the cycle in order and return the location fact it built."""
    landing_table = f"`{landing_db}`.`landing_table`"
    steps = [
        ("create_warehouse_tables", lambda: wh.create_warehouse_tables(spark, landing_db, dimension_db, facts_db, f"{root}/tables")),
        ("ingest_wire_stream", lambda: ingest_wire_stream(spark, source, f"{root}/ingest", landing_table)),
        ("load_dimensions", lambda: load_landed_rows(spark, f"{root}/ingest/archive", f"{root}/loaded", dimension_db)),
        ("build_facts", lambda: build_facts_from_tables(spark, dimension_db, facts_db)),
    ]
    done = []
    for name, step in steps:
        try:
            step()
        except Exception as exc:
            raise RefreshStepFailed(name, done, exc) from exc
        done.append(name)
    return spark.table(f"`{facts_db}`.`tweet_location_processed`").select(
        "location", "hour", "day", "month", "year", "retweets", "likes", "replies", "tweet_count"
    )
