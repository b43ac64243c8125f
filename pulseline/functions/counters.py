"""Reading engagement counters from text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseline.schemas import COUNTERS

# An optionally signed run of ASCII digits with surrounding ASCII white space.
_INT_TEXT = r"^[ \t\n\r\f\u000B]*([+-]?[0-9]+)[ \t\n\r\f\u000B]*$"
_INTEGRAL_VARIANTS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def read_counter_text(text) -> Column:
    """INT of counter text such as ' 7' or '-3'; NULL for empty, non-integer or
    out-of-range text."""
    c = _col(text)
    digits = F.regexp_extract(c, _INT_TEXT, 1)
    return F.when(c.rlike(_INT_TEXT), digits.try_cast("int"))


def metrics_by_name(metrics_text):
    """The four counters of an embedded metrics JSON object, by key name.

    A counter is kept only when its value is a JSON integer within INT range;
    any other value, a missing key, or a text that is not an object gives NULL.
    Other keys don't matter, even repeated ones; of a repeated counter, the last
    value counts."""
    text = _col(metrics_text)
    v = F.try_parse_json(text)
    obj = F.when(F.schema_of_variant(v).startswith("OBJECT"), v)
    out = []
    for name in COUNTERS:
        field = F.try_variant_get(obj, f"$.{name}", "variant")
        kind = F.schema_of_variant(field)
        known = F.when(kind.isin(_INTEGRAL_VARIANTS), F.try_variant_get(obj, f"$.{name}", "int"))
        # What is common to all counters comes first, so that Spark computes it once for the row.
        out.append(F.coalesce(known, F.when(v.isNull() & text.isNotNull(), _repeated_keys(text, name))).alias(name))
    return out


def _repeated_keys(text, name) -> Column:
    """A counter of an object that has a key twice, which variants don't allow. As
    the only item of an array, the object must end where the text does."""
    item = lambda kind: F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<`{name}`:{kind}>>")
    whole = text.rlike(r"(?s)^\s*\{.*\}\s*$") & (F.size(item("string")) == 1)
    return F.when(whole, F.get(item("bigint"), 0)[name].try_cast("int"))


def digits_only_int(text) -> Column:
    """Delete every non-digit, then read base-10 INT: '-5' gives 5, '1.5' gives 15;
    no digits or overflow gives NULL."""
    digits = F.regexp_replace(_col(text), "[^0-9]", "")
    return F.when(digits != F.lit(""), digits.try_cast("int"))


def metrics_by_position(metrics_text):
    """The historical reading: split on ', ' and take items 0-3 as retweet, reply,
    like and quote counts, keeping digits only."""
    parts = F.split(_col(metrics_text), ", ")
    return [digits_only_int(F.get(parts, i)).alias(name) for i, name in enumerate(COUNTERS)]
