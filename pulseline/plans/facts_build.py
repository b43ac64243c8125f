"""Building the three engagement fact tables from the four dimensions."""

from pyspark.sql import DataFrame, SparkSession

from pulseline.operators import facts
from pulseline.operators.dimensions import dim_author, dim_metrics, dim_properties, dim_text
from pulseline.plans.warehouse import create_database, overwrite_fact_table, run_together

FACT_TABLES = ("tweet_engagement_processed", "tweet_engagement_hour_processed", "tweet_location_processed")


def build_facts_from_dimensions(text: DataFrame, author: DataFrame, properties: DataFrame, metrics: DataFrame):
    """(detail, hourly, location) facts as lazy DataFrames."""
    detail = facts.fact_engagement(properties, metrics, text)
    hourly = facts.fact_engagement_hourly(properties, metrics, text)
    located = facts.fact_location_hourly(author, properties, metrics)
    return detail, hourly, located


def write_facts(spark: SparkSession, database: str, detail: DataFrame, hourly: DataFrame, located: DataFrame) -> None:
    create_database(spark, database)
    run_together(
        (lambda d=df, n=name: overwrite_fact_table(d, f"`{database}`.`{n}`"))
        for name, df in zip(FACT_TABLES, (detail, hourly, located))
    )


def build_engagement_facts(spark: SparkSession, landing: DataFrame, database: str) -> DataFrame:
    """Replace the three fact tables from landed rows taken as the four
    dimensions, and return the hourly fact as written.

    All three are planned over the same ``landing`` DataFrame, whose file
    listing is fixed when it is created, so they describe one snapshot."""
    detail, _, located = build_facts_from_dimensions(
        dim_text(landing), dim_author(landing), dim_properties(landing), dim_metrics(landing)
    )
    hourly = facts.fact_engagement_hourly_from_landing(landing)
    write_facts(spark, database, detail, hourly, located)
    return spark.table(f"`{database}`.`tweet_engagement_hour_processed`")


def build_facts_from_tables(spark: SparkSession, dimension_db: str, facts_db: str) -> None:
    """Rebuild the facts from the dimension tables in ``dimension_db``."""
    t = spark.table(f"`{dimension_db}`.`tweet_text_raw`")
    a = spark.table(f"`{dimension_db}`.`author_raw`")
    p = spark.table(f"`{dimension_db}`.`tweet_properties_raw`")
    m = spark.table(f"`{dimension_db}`.`metrics_raw`")
    write_facts(spark, facts_db, *build_facts_from_dimensions(t, a, p, m))
