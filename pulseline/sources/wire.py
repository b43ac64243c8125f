"""Wire records: flat JSON objects written back to back in one text line.

Splitting is a quote-aware scan expressed as one Java regular expression, so a
line is cut in the JVM without a Python round trip. The pattern walks the line
left to right: text outside records is skipped, '{' opens a record, JSON strings
(with backslash escapes) are consumed whole, nested objects are matched, and the
record ends at the brace that closes it. Where objects are nested too deeply for
the expression, the rest of the line goes through a fold that counts the depth. A
record that never closes (a cut-off tail) leaves the rest as leftover text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseline.schemas import WIRE_FIELDS

_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Deepest nesting of objects inside one record that the expression follows.
MAX_DEPTH = 32


def _object_pattern(depth: int) -> str:
    inner = rf'[^{{}}"]++|{_STRING}'
    pattern = rf"\{{(?:{inner})*+\}}"
    for _ in range(depth):
        pattern = rf"\{{(?:{inner}|{pattern})*+\}}"
    return pattern


RECORD = _object_pattern(MAX_DEPTH)
# One step of the scan: skipped text, then one whole record, anchored where the
# previous step ended.
_STEP = rf"(?s)\G([^{{]*+)({RECORD})"
_WHITE = r"(?U)\s"

REJECT_CUT_OFF = "no_whole_object"
REJECT_LEFTOVER = "leftover_text"
REJECT_INVALID = "invalid_json"
REJECT_NO_ID = "missing_tweet_id"


_TOKEN = r'[{}"\\]|[^{}"\\]++'


def _deep_cuts(text):
    """Where each record of ``text`` starts and ends, of any depth: an array of
    ``after`` (end of the record before), ``start`` and ``end``, counted from 0."""
    number = lambda x: F.lit(x).cast("int")
    none = F.array().cast("array<struct<after:int,start:int,end:int>>")
    first = F.struct(number(0).alias("at"), number(0).alias("depth"), number(0).alias("start"), number(0).alias("after"), F.lit(False).alias("quoted"), F.lit(False).alias("escaped"), none.alias("cuts"))

    def step(s, token):
        opens = ~s["quoted"] & (token == "{")
        closes = ~s["quoted"] & (token == "}") & (s["depth"] > 0)
        ends = closes & (s["depth"] == 1)
        quote = (token == '"') & (s["depth"] > 0) & ~s["escaped"]
        at = s["at"] + F.length(token)
        return F.struct(
            at.alias("at"),
            (s["depth"] + opens.cast("int") - closes.cast("int")).alias("depth"),
            F.when(opens & (s["depth"] == 0), s["at"]).otherwise(s["start"]).alias("start"),
            F.when(ends, at).otherwise(s["after"]).alias("after"),
            (s["quoted"] != quote).alias("quoted"),
            (s["quoted"] & ~s["escaped"] & (token == "\\")).alias("escaped"),
            F.when(ends, F.concat(s["cuts"], F.array(F.struct(s["after"].alias("after"), s["start"].alias("start"), at.alias("end"))))).otherwise(s["cuts"]).alias("cuts"),
        )

    return F.aggregate(F.regexp_extract_all(text, F.lit(_TOKEN), 0), first, step, lambda s: s["cuts"])


def cut_lines(lines: DataFrame, value_col="value", keep=("line_id",)) -> DataFrame:
    """Per line: its ``records`` in order, and the ``leftover`` text outside them.

    The regex runs once per line, in its own projection; records, skipped text
    and the unmatched tail are then cut from its matches. A tail with more opening
    braces than the regex can nest is folded."""
    value = F.col(value_col)
    matched = lines.select(*keep, value.alias("_value"), F.regexp_extract_all(value, F.lit(_STEP), 0).alias("_steps"))
    steps = F.col("_steps")
    records = F.transform(steps, lambda s: s.substr(F.instr(s, "{"), F.length(s)))
    gaps = F.transform(steps, lambda s: s.substr(F.lit(1), F.instr(s, "{") - 1))
    consumed = F.aggregate(steps, F.lit(0), lambda acc, s: acc + F.length(s))
    tail = F.substring(F.col("_value"), consumed + 1, F.length(F.col("_value")))
    cut = matched.select(*keep, records.alias("_records"), F.array_join(gaps, "").alias("_gaps"), tail.alias("_tail"))

    tail = F.col("_tail")
    deep = F.length(tail) - F.length(F.replace(tail, F.lit("{"), F.lit(""))) > MAX_DEPTH
    cut = cut.withColumn("_cuts", F.when(deep, _deep_cuts(tail)))
    piece = lambda start, end: F.substring(tail, start + 1, end - start)
    more = F.transform("_cuts", lambda c: piece(c["start"], c["end"]))
    between = F.array_join(F.transform("_cuts", lambda c: piece(c["after"], c["start"])), "")
    rest = F.concat(between, F.substring(tail, F.coalesce(F.get("_cuts", F.size("_cuts") - 1)["end"], F.lit(0)) + 1, F.length(tail)))
    return cut.select(
        *keep,
        F.when(deep, F.concat("_records", more)).otherwise(F.col("_records")).alias("records"),
        F.concat("_gaps", F.when(deep, rest).otherwise(tail)).alias("leftover"),
    )


def is_one_record() -> F.Column:
    """Of the columns of ``cut_lines``: whether a text is one JSON object and no more."""
    return (F.size("records") == 1) & ~has_leftover()


def has_leftover():
    return F.regexp_replace("leftover", _WHITE, "") != F.lit("")


def split_concatenated_json(lines: DataFrame, value_col="value", keep=("line_id",)):
    """Cut each line into records.

    Returns ``(records, rejects)``: ``records`` has the ``keep`` columns plus
    ``position`` (0-based order in the line) and ``record`` (the exact
    substring); ``rejects`` has one row per line with non-white-space text
    outside records, with that ``leftover`` text."""
    return records_of(cut_lines(lines, value_col, keep), keep)


def records_of(cut: DataFrame, keep=("line_id",)):
    """``(records, rejects)`` as in ``split_concatenated_json``, of lines that
    ``cut_lines`` has cut."""
    # Before an inner explode, the optimizer looks for lines without records, which cuts every line again.
    out = cut.select(*keep, F.posexplode_outer("records").alias("position", "record")).where(F.col("record").isNotNull())
    return out, cut.select(*keep, "leftover").where(has_leftover())


_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
}
_WIRE_SCHEMA = ", ".join(f"`{f}` STRING" for f in WIRE_FIELDS) + ", `_corrupt_record` STRING"


def parse_json_records(records: DataFrame, record_col="record", keep=("line_id", "position"), location_key="location_name"):
    """Parse records into the eight wire fields as text.

    Returns ``(parsed, rejects)``. ``parsed`` keeps records that are valid JSON
    objects with a non-NULL tweet_id; the place is read from ``location_key``
    into ``location`` (``location_key='location'`` reproduces the historical
    reading that never found it). ``rejects`` holds the other records with a
    ``reason``."""
    fields = [f for f in WIRE_FIELDS if f != "location_name"]
    schema = _WIRE_SCHEMA
    if location_key != "location_name":
        schema = schema.replace("`location_name`", f"`{location_key}`")
    # A one-element explode keeps the optimizer from repeating the parse for each field.
    j = F.explode(F.array(F.from_json(F.col(record_col), schema, _JSON_OPTIONS)))
    staged = records.select(*keep, F.col(record_col), j.alias("_j"))
    valid = F.col("_j._corrupt_record").isNull()
    has_id = F.col("_j.tweet_id").isNotNull()
    parsed = staged.where(valid & has_id).select(
        *keep,
        *[F.col(f"_j.{f}").alias(f) for f in fields[:3]],
        F.col(f"_j.`{location_key}`").alias("location"),
        *[F.col(f"_j.{f}").alias(f) for f in fields[3:]],
    )
    rejects = staged.where(~(valid & has_id)).select(
        *keep,
        F.col(record_col),
        F.when(valid, F.lit(REJECT_NO_ID)).otherwise(F.lit(REJECT_INVALID)).alias("reason"),
    )
    return parsed, rejects


def reject_reasons(records):
    """Why each record of an array would be rejected, NULL for a good one."""
    parsed = F.transform(records, lambda r: F.from_json(r, _WIRE_SCHEMA, _JSON_OPTIONS))
    return F.transform(
        parsed,
        lambda j: F.when(j["_corrupt_record"].isNotNull(), F.lit(REJECT_INVALID)).when(j["tweet_id"].isNull(), F.lit(REJECT_NO_ID)),
    )
