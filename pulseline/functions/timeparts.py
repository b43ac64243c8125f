"""Reading post times and deriving UTC hour parts, independent of the session
time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with seconds, an optional fraction and a mandatory zone.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
# Keeps at most six fraction digits, the precision of a Spark timestamp.
_TRIM_FRACTION = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d{1,6})?\d*(Z|[+-]\d{2}:\d{2})$"
_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text) -> Column:
    """TIMESTAMP of an ISO text with an explicit zone ('Z' or +HH:MM); NULL for
    anything else (no zone, junk, impossible dates, NULL)."""
    c = _col(text)
    trimmed = F.regexp_replace(c, _TRIM_FRACTION, "$1$2$3")
    return F.when(c.rlike(ISO_INSTANT), F.try_to_timestamp(trimmed, F.lit(_FORMAT)))


def hour_index(ts) -> Column:
    """Whole hours since 1970-01-01T00:00Z."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR)).cast("long")


def hour_start(ts) -> Column:
    """The UTC hour that holds an instant, as a TIMESTAMP."""
    return F.timestamp_micros(hour_index(ts) * F.lit(MICROS_PER_HOUR))


def hour_parts(ts):
    """(year, month, day, hour) columns of an instant, in UTC."""
    micros = F.unix_micros(_col(ts))
    date = F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))
    return [
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day"),
        F.pmod(F.floor(micros / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int").alias("hour"),
    ]


def hour_start_of_parts(year="year", month="month", day="day", hour="hour") -> Column:
    """TIMESTAMP of the UTC hour given by integer parts; NULL if any is NULL."""
    date = F.make_date(_col(year), _col(month), _col(day))
    micros = F.unix_date(date).cast("long") * F.lit(MICROS_PER_DAY) + _col(hour).cast(
        "long"
    ) * F.lit(MICROS_PER_HOUR)
    return F.timestamp_micros(micros)


def date_of_parts(year="year", month="month", day="day") -> Column:
    return F.make_date(_col(year), _col(month), _col(day))


def hour_index_of_parts(year="year", month="month", day="day", hour="hour") -> Column:
    """Whole hours since the epoch of the UTC hour given by integer parts."""
    return hour_index(hour_start_of_parts(year, month, day, hour))


def has_hour_parts() -> Column:
    return F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull() & F.col("hour").isNotNull()


def has_date_parts() -> Column:
    return F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull()
