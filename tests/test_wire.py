"""Wire records against the plain-Python scanner and JSON parser."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulseline import jobs
from pulseline.functions import hour_parts, metrics_by_name, metrics_by_position, parse_instant
from pulseline.sources.wire import split_concatenated_json
from tests import brute

SCALES = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=SCALES)
def wire(request, data_root):
    d = f"{data_root}/{request.param}"
    rows, rejects = brute.wire_rows(d)
    return d, rows, rejects


def test_split_matches_scanner(spark, wire):
    d, _, _ = wire
    expected = []
    for line in brute.table(d, "wire_lines"):
        recs, _ = brute.scan(line["value"] or "")
        expected += [(line["line_id"], i, r) for i, r in enumerate(recs)]
    got = [tuple(r) for r in jobs.split_concatenated_json(spark, d).collect()]
    assert sorted(got) == sorted(expected)


def test_parse_matches_json(spark, wire):
    d, rows, _ = wire
    fields = ["tweet_id", "tweet_text", "created_at", "location_name", "language", "author_name", "author_verified", "public_metrics"]
    expected = sorted(
        (lid, pos, *[brute.as_text(o.get(f)) for f in fields]) for lid, _, pos, o in rows
    )
    got = sorted(tuple(r) for r in jobs.parse_json_records(spark, d).collect())
    assert got == expected


def test_rejects_are_written(spark, wire, scratch):
    d, _, rejects = wire
    out = f"{scratch}/rejects-{abs(hash(d))}"
    jobs.split_concatenated_json(spark, d, rejects_out=f"{out}/split")
    jobs.parse_json_records(spark, d, rejects_out=f"{out}/parse")
    assert spark.read.parquet(f"{out}/split").count() == len(rejects["leftover_text"])
    reasons = collections.Counter(r.reason for r in spark.read.parquet(f"{out}/parse").collect())
    assert reasons == {k: len(v) for k, v in rejects.items() if k != "leftover_text" and v}


def test_reject_summary(spark, wire):
    d, _, rejects = wire
    got = {r.reason: (r.rejects, r.lines) for r in jobs.wire_reject_summary(spark, d).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in rejects.items()}


def test_unpack_metrics_by_name(spark, wire):
    d, rows, _ = wire
    keys = ["retweet_count", "reply_count", "like_count", "quote_count"]
    expected = sorted((lid, pos, o["tweet_id"], *[brute.counter(o.get("public_metrics"), k) for k in keys]) for lid, _, pos, o in rows)
    got = sorted(tuple(r) for r in jobs.unpack_metrics(spark, d).collect())
    assert got == expected


def test_time_parts_and_labels(spark, wire):
    d, rows, _ = wire
    got = {(r.line_id, r.position): r for r in jobs.time_parts(spark, d).collect()}
    types = {(r.line_id, r.position): r.tweet_type for r in jobs.classify_tweet_type(spark, d).collect()}
    modes = {(r.line_id, r.position): r.work_location for r in jobs.classify_work_location(spark, d).collect()}
    places = {(r.line_id, r.position): r.location for r in jobs.location_or_default(spark, d).collect()}
    for lid, _, pos, o in rows:
        k = (lid, pos)
        ts = brute.instant(o.get("created_at"))
        want = (ts.year, ts.month, ts.day, ts.hour) if ts else (None, None, None, None)
        assert (got[k].year, got[k].month, got[k].day, got[k].hour) == want, o.get("created_at")
        assert types[k] == brute.tweet_type(o.get("tweet_text"))
        assert modes[k] == brute.work_location(o.get("tweet_text"))
        loc = o.get("location_name")
        assert places[k] == (loc if isinstance(loc, str) and loc != "" else "UnDetermined")


def test_late_arrival_report(spark, wire):
    d, rows, _ = wire
    agg = collections.defaultdict(lambda: [0, 0, None])
    for _, received, _, o in rows:
        ts = brute.instant(o.get("created_at"))
        if ts is None:
            continue
        rec = received if received.tzinfo is None else received.astimezone(dt.timezone.utc).replace(tzinfo=None)
        delay = rec - ts
        micros = delay.days * 86_400_000_000 + delay.seconds * 1_000_000 + delay.microseconds
        h = ts.replace(minute=0, second=0, microsecond=0)
        a = agg[h]
        a[0] += 1
        a[1] += micros > 3_600_000_000
        secs = micros // 1_000_000
        a[2] = secs if a[2] is None else max(a[2], secs)
    got = {r.hour_start: (r.records, r.late_records, r.max_delay_seconds) for r in jobs.late_arrival_report(spark, d).collect()}
    assert got == {k: tuple(v) for k, v in agg.items()}


def test_first_delivery_and_sessions(spark, wire):
    d, rows, _ = wire
    first = {}
    count = collections.Counter()
    for lid, received, pos, o in rows:
        key = (received, lid, pos)
        t = o["tweet_id"]
        t = brute.as_text(t)
        count[t] += 1
        if t not in first or key < first[t][0]:
            first[t] = (key, o)
    got = {r.tweet_id: (r.line_id, r.position, r.deliveries) for r in jobs.streaming_dedup_posts_batch(spark, d).collect()}
    assert got == {t: (k[1], k[2], count[t]) for t, (k, _) in first.items()}
    by_author = collections.defaultdict(list)
    for t, (_, o) in first.items():
        ts = brute.instant(o.get("created_at"))
        if o.get("author_name") is not None and ts is not None:
            by_author[o["author_name"]].append(ts)
    expected = set()
    for a, times in by_author.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > 1800:
                expected.add((a, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        expected.add((a, start, prev, n))
    got = {tuple(r) for r in jobs.author_activity_sessions(spark, d).collect()}
    assert got == expected


def test_sliding_windows(spark, wire):
    d, rows, _ = wire
    agg = collections.defaultdict(lambda: [0, None, 0])
    for _, _, _, o in rows:
        ts = brute.instant(o.get("created_at"))
        if ts is None:
            continue
        like = brute.counter(o.get("public_metrics"), "like_count")
        epoch = dt.datetime(1970, 1, 1)
        minutes = int((ts - epoch).total_seconds() // 600) * 10
        for k in range(6):
            start = epoch + dt.timedelta(minutes=minutes - 10 * k)
            a = agg[start]
            a[0] += 1
            if like is not None:
                a[1] = like if a[1] is None else a[1] + like
            a[2] += brute.tweet_type(o.get("tweet_text")) == "Job Alert"
    got = {r.window_start: (r.records, r.likes, r.job_alerts) for r in jobs.sliding_window_engagement(spark, d).collect()}
    assert got == {k: tuple(v) for k, v in agg.items()}


def test_edge_cases_built_here(spark):
    # Made-up wire lines for the test: quoting traps, a cut-off tail, a nested
    # object, reordered and bad counters, and odd time texts.
    lines = [
        (1, '{"tweet_id": "1", "tweet_text": "a }{ b ### \\"q\\" \\\\", "public_metrics": "{\\"like_count\\": 3, \\"retweet_count\\": -2}"}'
            '{"tweet_id": "2", "x": {"y": {"z": "}"}}}  {"tweet_id": "3", "tweet_text": "cut'),
        (2, 'junk {"tweet_id": null} {"a": 1} {bad json}'),
        (3, ""),
    ]
    df = spark.createDataFrame(lines, "line_id long, value string").withColumn("received_at", F.current_timestamp())
    from pulseline.operators.wire_reports import wire_records
    from pulseline.sources.wire import split_concatenated_json

    records, leftovers = split_concatenated_json(df)
    recs = {(r.line_id, r.position): r.record for r in records.collect()}
    assert len(recs) == 5 and recs[(1, 1)].endswith('"}"}}}')
    left = {r.line_id: r.leftover for r in leftovers.collect()}
    assert set(left) == {1, 2} and left[1].strip().startswith('{"tweet_id": "3"')
    parsed, _, bad = wire_records(df)
    assert sorted(r.tweet_id for r in parsed.collect()) == ["1", "2"]
    assert collections.Counter(r.reason for r in bad.collect()) == {"missing_tweet_id": 2, "invalid_json": 1}
    m = spark.createDataFrame(
        [('{"retweet_count": 1, "reply_count": "2", "like_count": 1.5, "quote_count": 3000000000, "extra": 9}',),
         ('{"quote_count": 4, "like_count": 3, "reply_count": 2, "retweet_count": 1}',), ("[1, 2]",), (None,)],
        "pm string",
    )
    from pulseline.functions import metrics_by_name

    assert [tuple(r) for r in m.select(*metrics_by_name("pm")).collect()] == [
        (1, None, None, None), (1, 2, 3, 4), (None, None, None, None), (None, None, None, None)]
    pos = spark.createDataFrame([('{"a": -5, "b": 1.5, "c": none, "d": 3000000000}',)], "pm string")
    assert tuple(pos.select(*metrics_by_position("pm")).first()) == (5, 15, None, None)
    times = spark.createDataFrame(
        [("2023-12-31T23:30:00.000Z",), ("2025-06-02T13:08:24+05:30",), ("junk",), ("2025-06-02T13:08:24",), (None,)], "t string"
    )
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = [tuple(r) for r in times.select(*hour_parts(parse_instant(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [(2023, 12, 31, 23), (2025, 6, 2, 7)] + [(None,) * 4] * 3


def test_split_follows_deep_nesting(spark):
    # A made-up line: records of several depths, each followed by another.
    records = ['{"a": ' * depth + "1" + "}" * depth for depth in (1, 10, 100, 2)]
    lines = spark.createDataFrame([(1, "".join(records))], "line_id long, value string")
    found, rejects = split_concatenated_json(lines)
    assert [r.record for r in found.orderBy("position").collect()] == records
    assert rejects.count() == 0


def test_records_of_any_depth(spark):
    """Made-up lines with deep records between flat ones, odd quotes and cut-off ends."""
    deep = lambda n, inner='"}{ \\\\\\" é"': '{"a":' * n + inner + "}" * n
    lines = [
        deep(1) + deep(n) + 'stray "' + deep(2) + deep(n + 1, "1") + " " + deep(3) + tail
        for n in (31, 32, 33, 129, 1000)
        for tail in ("", "}", deep(200)[:-1], '{"cut')
    ]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    records, rejects = split_concatenated_json(df)
    got, left = collections.defaultdict(dict), {r.line_id: r.leftover for r in rejects.collect()}
    for r in records.collect():
        got[r.line_id][r.position] = r.record
    for i, line in enumerate(lines):
        want, rest = brute.scan(line)
        assert [got[i][k] for k in sorted(got[i])] == want and len(want) == 5
        assert left[i] == rest


def test_repeated_keys_leave_counters_alone(spark):
    texts = [
        '{"like_count": 5, "x": 1, "x": {"y": 2}, "retweet_count": "7", "reply_count": 1.5, "quote_count": 3000000000}',
        ' {"like_count": 5, "like_count": 6} ',
        '{"like_count": 5, "x": 1, "x": 2} {"like_count": 6}',
        '{"like_count": 5, "x": 1, "x": 2}, {"like_count": 6}',
        '{"like_count": 5, "x": 1, "x": ',
        '[{"like_count": 5, "x": 1, "x": 2}]',
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    got = [tuple(r) for r in df.select(*metrics_by_name("m")).collect()]
    none = (None,) * 4
    assert got == [(None, None, 5, None), (None, None, 6, None), none, none, none, none, none]
