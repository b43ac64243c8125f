"""Five hand-worked posts through wire records, landing rows and both hourly
facts, in the current reading and in the historical one (every post a job
alert, place read from a key the producer never sends, counters by position).
The posts are made up for the test."""

import json

from pyspark.sql import functions as F

from pulseline.operators import facts
from pulseline.operators.dimensions import dim_author, dim_metrics, dim_properties, dim_text
from pulseline.operators.landing import landing_from_wire
from pulseline.sources.wire import parse_json_records, split_concatenated_json

POSTS = [
    ("1", "We are HIRING, fully remote", "10:05:00.000", "Cairo", 2, 1, 10, 0),
    ("2", "Job alert: office or remote", "10:59:59.999", "Cairo", 3, 0, 5, 1),
    ("3", "#job_alert work from home", "10:30:00.000", "", 0, 2, 1, 0),
    ("4", "Our new office dog", "10:45:00.000", "Berlin", 7, 4, 40, 2),
    ("5", "hiring on-premise", "11:00:00.000", "Cairo", 1, 0, 0, 0),
]


def _line():
    out = []
    for tid, text, t, place, rt, rp, lk, qt in POSTS:
        metrics = {"retweet_count": rt, "reply_count": rp, "like_count": lk, "quote_count": qt}
        out.append(json.dumps({
            "tweet_id": tid, "tweet_text": text, "created_at": f"2023-05-06T{t}Z", "location_name": place,
            "language": "en", "author_name": f"Author {tid}", "author_verified": False,
            "public_metrics": json.dumps(metrics),
        }))
    return "".join(out)


def _facts(spark, as_written):
    lines = spark.createDataFrame([(1, _line())], "line_id long, value string")
    records, _ = split_concatenated_json(lines)
    parsed, _ = parse_json_records(records, location_key="location" if as_written else "location_name")
    if as_written:
        landed = landing_from_wire(parsed, metrics="position", tweet_type_rules=[], tweet_type_default="Job Alert")
    else:
        landed = landing_from_wire(parsed)
    hourly = facts.fact_engagement_hourly(dim_properties(landed), dim_metrics(landed), dim_text(landed))
    located = facts.fact_location_hourly(dim_author(landed), dim_properties(landed), dim_metrics(landed))
    a1 = {(r.work_location, r.hour): (r.like_count, r.retweet_count) for r in hourly.collect()}
    a2 = {(r.location, r.hour): (r.retweets, r.likes, r.replies, r.tweet_count) for r in located.collect()}
    assert {r.tweet_type for r in hourly.collect()} == {"Job Alert"}
    return a1, a2


def test_golden_current_reading(spark):
    a1, a2 = _facts(spark, as_written=False)
    assert a1 == {("Remote", 10): (15, 5), ("Work From Home", 10): (1, 0), ("On Office", 11): (0, 1)}
    assert a2 == {("Cairo", 10): (5, 15, 1, 2), ("UnDetermined", 10): (0, 1, 2, 1), ("Cairo", 11): (1, 0, 0, 1)}


def test_golden_historical_reading(spark):
    a1, a2 = _facts(spark, as_written=True)
    assert a1 == {
        ("Remote", 10): (15, 5), ("Work From Home", 10): (1, 0), ("On Office", 11): (0, 1), ("On Office", 10): (40, 7)
    }
    assert a2 == {("UnDetermined", 10): (12, 56, 7, 4), ("UnDetermined", 11): (1, 0, 0, 1)}


def test_repeated_landing_multiplies_detail_not_refresh(spark):
    lines = spark.createDataFrame([(1, _line())], "line_id long, value string")
    records, _ = split_concatenated_json(lines)
    parsed, _ = parse_json_records(records)
    landed = landing_from_wire(parsed).where(F.col("tweet_id") == "1")
    twice = landed.unionByName(landed)
    detail = facts.fact_engagement(dim_properties(twice), dim_metrics(twice), dim_text(twice))
    assert detail.count() == 8
    from pulseline.operators.landing import latest_capture_per_post

    posts = latest_capture_per_post(twice)
    detail_once, _, _ = facts.facts_from_posts(posts)
    assert detail_once.count() == 1


def test_single_scan_hourly_fact_equals_dimension_form(spark, data_root):
    from pulseline.sources import read_table
    from tests.compare import rows_of

    landed = read_table(spark, f"{data_root}/odd", "landing_archive")
    a = facts.fact_engagement_hourly(dim_properties(landed), dim_metrics(landed), dim_text(landed))
    b = facts.fact_engagement_hourly_from_landing(landed)
    assert rows_of(tuple(r) for r in a.collect()) == rows_of(tuple(r) for r in b.collect())
