"""The four dimensions: vertical slices of landed rows, one row per landed row,
each keyed by tweet_id and partitioned by UTC hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseline.functions import read_counter_text
from pulseline.schemas import COUNTERS, DIM_AUTHOR, DIM_METRICS, DIM_PROPERTIES, DIM_TEXT, HOUR_KEY


def dim_text(landing: DataFrame) -> DataFrame:
    return landing.select(*DIM_TEXT, *HOUR_KEY)


def dim_author(landing: DataFrame) -> DataFrame:
    return landing.select(*DIM_AUTHOR, *HOUR_KEY)


def dim_properties(landing: DataFrame) -> DataFrame:
    return landing.select(*DIM_PROPERTIES, *HOUR_KEY)


def counters_as_int(landing: DataFrame) -> DataFrame:
    """Landing rows with text counters turned into INT (see ``read_counter_text``);
    INT counters pass through unchanged."""
    types = dict(landing.dtypes)
    return landing.select(
        *[
            (read_counter_text(c) if types[c] == "string" else F.col(c)).alias(c) if c in COUNTERS else F.col(c)
            for c in landing.columns
        ]
    )


def dim_metrics(landing: DataFrame) -> DataFrame:
    return counters_as_int(landing.select(*DIM_METRICS, *HOUR_KEY))


DIMENSION_BUILDERS = {
    "tweet_text_raw": dim_text,
    "author_raw": dim_author,
    "tweet_properties_raw": dim_properties,
    "metrics_raw": dim_metrics,
}


# Expected-result SQL (DuckDB) over landing_capture.
DIM_TEXT_SQL = "SELECT tweet_id, tweet_text, year, month, day, hour FROM landing_capture"
DIM_AUTHOR_SQL = (
    "SELECT tweet_id, author_name, author_verified, location, year, month, day, hour FROM landing_capture"
)
DIM_PROPERTIES_SQL = (
    "SELECT tweet_id, work_location, tweet_type, created_at, language, year, month, day, hour FROM landing_capture"
)
_READ_COUNTER = (
    "CASE WHEN regexp_matches({c}, '^[ \\t\\n\\r\\f\\v]*[+-]?[0-9]+[ \\t\\n\\r\\f\\v]*$') "
    "THEN TRY_CAST(trim({c}, ' \t\n\r\f\v') AS INTEGER) END AS {c}"
)
DIM_METRICS_SQL = (
    "SELECT tweet_id, "
    + ", ".join(_READ_COUNTER.format(c=c) for c in COUNTERS)
    + ", year, month, day, hour FROM landing_capture"
)
