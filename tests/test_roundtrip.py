"""Property: wire records written back to back, whatever their text holds,
split and parse back to exactly the fields that were written."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pulseline.sources.wire import parse_json_records, split_concatenated_json

# Made-up post texts for the test, biased towards characters that confuse
# naive splitting: braces, quotes, backslashes, markers and line breaks.
FRAGMENTS = list('{}"\\#:,[] \n\tabéف') + ["\U0001F680", "}{", "###", '\\"']
TRICKY = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
RECORD = st.fixed_dictionaries(
    {
        "tweet_id": st.integers(min_value=0, max_value=10**18).map(str),
        "tweet_text": st.one_of(st.none(), TRICKY),
        "location_name": st.one_of(st.none(), TRICKY),
        "author_verified": st.one_of(st.none(), st.booleans()),
    }
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(st.lists(RECORD, min_size=1, max_size=6), min_size=1, max_size=8), ascii_only=st.booleans())
def test_concatenated_records_round_trip(spark, lines, ascii_only):
    rows = [(i, "".join(json.dumps(r, ensure_ascii=ascii_only) for r in recs)) for i, recs in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id long, value string")
    records, leftovers = split_concatenated_json(df)
    parsed, rejects = parse_json_records(records)
    assert leftovers.count() == 0 and rejects.count() == 0
    got = sorted(
        (r.line_id, r.position, r.tweet_id, r.tweet_text, r.location, r.author_verified) for r in parsed.collect()
    )
    want = sorted(
        (i, p, r["tweet_id"], r["tweet_text"], r["location_name"],
         None if r["author_verified"] is None else str(r["author_verified"]).lower())
        for i, recs in enumerate(lines)
        for p, r in enumerate(recs)
    )
    assert got == want
