"""Fixed schemas of every table the engine reads or writes."""

from pyspark.sql import types as T

HOUR_KEY = ["year", "month", "day", "hour"]
COUNTERS = ["retweet_count", "reply_count", "like_count", "quote_count"]

# One saved search response per row.
PUBLIC_METRICS = T.StructType([T.StructField(c, T.LongType()) for c in COUNTERS])
POST = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("author_id", T.StringType()),
        T.StructField("geo", T.StructType([T.StructField("place_id", T.StringType())])),
        T.StructField("public_metrics", PUBLIC_METRICS),
    ]
)
USER = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("verified", T.BooleanType()),
    ]
)
PLACE = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])
SEARCH_PAGE = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("query", T.StringType()),
        T.StructField("data", T.ArrayType(POST)),
        T.StructField(
            "includes",
            T.StructType(
                [
                    T.StructField("users", T.ArrayType(USER)),
                    T.StructField("places", T.ArrayType(PLACE)),
                ]
            ),
        ),
    ]
)

# Raw lines as the stream receives them.
WIRE_LINE = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Fields of one wire record, all read as text. The place travels as location_name.
WIRE_FIELDS = [
    "tweet_id",
    "tweet_text",
    "created_at",
    "location_name",
    "language",
    "author_name",
    "author_verified",
    "public_metrics",
]

_TEXT_HEAD = [
    "tweet_id",
    "tweet_text",
    "created_at",
    "location",
    "language",
    "author_name",
    "author_verified",
]
_TEXT_TAIL = ["tweet_type", "work_location"]

LANDING_COLUMNS = _TEXT_HEAD + COUNTERS + _TEXT_TAIL + HOUR_KEY


def _landing(counter_type):
    return T.StructType(
        [T.StructField(c, T.StringType()) for c in _TEXT_HEAD]
        + [T.StructField(c, counter_type) for c in COUNTERS]
        + [T.StructField(c, T.StringType()) for c in _TEXT_TAIL]
        + [T.StructField(c, T.IntegerType()) for c in HOUR_KEY]
    )


# Landed rows with INT counters (the hourly archive) and with text counters
# (the landing table).
LANDING = _landing(T.IntegerType())
LANDING_TEXT = _landing(T.StringType())

# Dimension columns, without the hour partition columns that follow them.
DIM_TEXT = ["tweet_id", "tweet_text"]
DIM_AUTHOR = ["tweet_id", "author_name", "author_verified", "location"]
DIM_PROPERTIES = ["tweet_id", "work_location", "tweet_type", "created_at", "language"]
DIM_METRICS = ["tweet_id"] + COUNTERS

DIMENSIONS = {
    "tweet_text_raw": DIM_TEXT,
    "author_raw": DIM_AUTHOR,
    "tweet_properties_raw": DIM_PROPERTIES,
    "metrics_raw": DIM_METRICS,
}
