"""Reports without expected-result SQL, checked against plain Python over the same
Parquet files."""

import collections
import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from pulseline import jobs
from pulseline.sources.wire import split_concatenated_json
from tests import brute
from tests.compare import counting, rows_of

SCALE = "odd"


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/{SCALE}"


@pytest.fixture(scope="module")
def latest(spark, tables):
    return [r.asDict() for r in jobs.latest_capture_per_post(spark, tables).collect()]


def test_hashtags_and_mentions(spark, tables, latest):
    hourly = collections.Counter()
    total = collections.Counter()
    pairs = collections.Counter()
    mentions = collections.Counter()
    for p in latest:
        if p["tweet_text"] is None:
            continue
        tags = brute.marked(p["tweet_text"], "#")
        for t in tags:
            total[t] += 1
            if None not in (p["year"], p["month"], p["day"], p["hour"]):
                hourly[(p["year"], p["month"], p["day"], p["hour"], t)] += 1
        for i, a in enumerate(tags):
            for b in tags[i + 1:]:
                pairs[(a, b)] += 1
        for h in brute.marked(p["tweet_text"], "@"):
            mentions[(p["author_name"], h)] += 1
    got = {tuple(r)[:5]: r.posts for r in jobs.hashtag_counts_hourly(spark, tables).collect()}
    assert got == dict(hourly)
    got_pairs = {(r.tag_a, r.tag_b): r.posts for r in jobs.hashtag_cooccurrence_pairs(spark, tables).collect()}
    assert got_pairs == dict(pairs)
    got_m = {(r.author_name, r.handle): r.posts for r in jobs.mention_edges(spark, tables).collect()}
    assert got_m == dict(mentions)
    top = jobs.approx_top_hashtags(spark, tables).collect()
    n_any = sum(1 for p in latest if p["tweet_text"] is not None and brute.marked(p["tweet_text"], "#"))
    assert len(top) == min(20, len(total))
    c20 = sorted(total.values(), reverse=True)[len(top) - 1]
    names = {r.hashtag for r in top}
    for r in top:
        assert abs(r.approx_posts - total[r.hashtag]) <= 0.01 * n_any
    assert all(t in names for t, c in total.items() if c >= c20 + 0.02 * n_any)
    assert not any(total[t] < c20 - 0.02 * n_any for t in names)


def test_hashtag_engagement(spark, tables, latest):
    agg = collections.defaultdict(lambda: [0, 0, 0, 0])
    for p in latest:
        if p["tweet_text"] is None:
            continue
        for t in brute.marked(p["tweet_text"], "#"):
            a = agg[t]
            a[0] += 1
            a[1] += p["like_count"] or 0
            a[2] += p["retweet_count"] or 0
            a[3] += (p["tweet_type"] or "").lower() == "job alert"
    got = {r.hashtag: tuple(r)[1:] for r in jobs.hashtag_engagement(spark, tables).collect()}
    assert set(got) == set(agg)
    for t, (n, likes, rts, alerts) in agg.items():
        g = got[t]
        assert g[:3] == (n, likes, rts) and brute.close(g[3], likes / n) and brute.close(g[4], alerts / n)


def test_trending_hashtags(spark, tables, latest):
    daily = collections.Counter()
    for p in latest:
        if p["tweet_text"] is None or None in (p["year"], p["month"], p["day"]):
            continue
        d = dt.date(p["year"], p["month"], p["day"])
        for t in brute.marked(p["tweet_text"], "#"):
            daily[(d, t)] += 1
    got = {(r.post_date, r.hashtag): (r.posts, r.prev_posts, r.growth) for r in jobs.trending_hashtags_daily(spark, tables).collect()}
    want = {}
    for (d, t), n in daily.items():
        prev = daily.get((d - dt.timedelta(days=1), t), 0)
        want[(d, t)] = (n, prev, (n + 1) / (prev + 1))
    assert got == want


def _edges(latest):
    e = collections.Counter()
    for p in latest:
        if p["tweet_text"] is not None:
            for h in brute.marked(p["tweet_text"], "@"):
                e[(p["author_name"], "@" + h)] += 1
    return e


def test_pagerank_matches_power_iteration(spark, tables, latest):
    e = _edges(latest)
    nodes = sorted({a for a, _ in e} | {b for _, b in e})
    out = collections.Counter()
    for (a, _), w in e.items():
        out[a] += w
    n = len(nodes)
    r = {v: 1.0 / n for v in nodes}
    for _ in range(300):
        dangling = sum(r[v] for v in nodes if out[v] == 0)
        nr = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for (a, b), w in e.items():
            nr[b] += 0.85 * r[a] * w / out[a]
        r = nr
    got = {row.node: row.rank for row in jobs.mention_graph_pagerank(spark, tables).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    assert all(brute.close(got[v], r[v], 1e-6) for v in nodes)


def test_components_match_search(spark, tables, latest):
    adj = collections.defaultdict(set)
    for a, b in _edges(latest):
        adj[a].add(b)
        adj[b].add(a)
    comp = {}
    for v in adj:
        if v in comp:
            continue
        stack, members = [v], {v}
        while stack:
            x = stack.pop()
            for y in adj[x]:
                if y not in members:
                    members.add(y)
                    stack.append(y)
        name = min(members)
        for m in members:
            comp[m] = (name, len(members))
    got = {r.node: (r.component, r.size) for r in jobs.mention_graph_components(spark, tables).collect()}
    assert got == comp


def test_running_totals(spark, tables, latest):
    by_author = collections.defaultdict(list)
    for p in latest:
        ts = brute.instant(p["created_at"])
        if ts is not None:
            by_author[p["author_name"]].append((ts, p["tweet_id"], p["like_count"] or 0))
    want = {}
    for a, posts in by_author.items():
        total = 0
        for i, (ts, tid, likes) in enumerate(sorted(posts)):
            total += likes
            want[tid] = (a, ts, i + 1, total)
    got = {r.tweet_id: (r.author_name, r.created_ts, r.post_number, r.running_likes) for r in jobs.author_running_totals(spark, tables).collect()}
    assert got == want


def test_author_profiles_and_audits(spark, tables):
    rows = brute.table(tables, "landing_archive")
    prof = collections.defaultdict(lambda: {"rows": 0, "ids": set(), "alerts": set(), "langs": set(), "ts": [], "ver": False})
    for r in rows:
        p = prof[r["author_name"]]
        p["rows"] += 1
        p["ids"].add(r["tweet_id"])
        if (r["tweet_type"] or "").lower() == "job alert":
            p["alerts"].add(r["tweet_id"])
        if r["language"] is not None:
            p["langs"].add(r["language"])
        ts = brute.instant(r["created_at"])
        if ts is not None:
            p["ts"].append(ts)
        p["ver"] |= r["author_verified"] == "true"
    want = {
        a: (p["rows"], len(p["ids"]), len(p["alerts"]), len(p["langs"]), min(p["ts"], default=None), max(p["ts"], default=None), p["ver"])
        for a, p in prof.items()
    }
    got = {r.author_name: tuple(r)[1:] for r in jobs.author_profiles(spark, tables).collect()}
    assert got == want
    drift = collections.defaultdict(lambda: [0, 0, 0, 0])
    ws = "".join(chr(c) for c in range(0x110000) if chr(c).isspace() and c not in range(0x1C, 0x20))
    for r in rows:
        if None in (r["year"], r["month"], r["day"]):
            continue
        d = drift[dt.date(r["year"], r["month"], r["day"])]
        d[0] += 1
        d[1] += r["tweet_type"].strip(ws).lower() != brute.tweet_type(r["tweet_text"]).lower()
        d[2] += r["work_location"] != brute.work_location(r["tweet_text"])
        d[3] += r["location"] == "UnDetermined"
    got = {r.post_date: tuple(r)[1:] for r in jobs.label_drift_audit(spark, tables).collect()}
    assert got == {k: tuple(v) for k, v in drift.items()}


def test_column_quality_profile(spark, tables):
    rows = brute.table(tables, "landing_archive")
    ws = "".join(chr(c) for c in range(0x110000) if chr(c).isspace() and c not in range(0x1C, 0x20))
    got = {r.column_name: tuple(r)[1:] for r in jobs.column_quality_profile(spark, tables).collect()}
    cols = list(rows[0].keys())
    for i, c in enumerate(cols):
        vals = [r[c] for r in rows]
        text = isinstance(next((v for v in vals if v is not None), ""), str)
        nn = [v for v in vals if v is not None]
        empties = sum(v == "" for v in nn) if text else None
        padded = sum(v != "" and (v[0] in ws or v[-1] in ws) for v in nn) if text else None
        assert got[c] == (i + 1, len(vals) - len(nn), empties, padded, len(set(nn))), c


def test_page_reconciliation_and_encoding(spark, tables):
    pages = brute.table(tables, "search_pages")
    want = {}
    for p in pages:
        inc = p["includes"] or {}
        users, places = inc.get("users"), inc.get("places")
        entries = [e for e in (p["data"] or []) if e is not None]
        unmatched = sum(1 for e in entries if not any(u is not None and u["id"] == e["author_id"] and e["author_id"] is not None for u in users or []))
        tagged = [e for e in entries if e["geo"] is not None]

        def place(e):
            m = [x for x in places or [] if x is not None and x["id"] is not None and x["id"] == e["geo"]["place_id"]]
            return (m[0]["name"] or "") if m else ""

        ids = [u["id"] for u in users or [] if u is not None and u["id"] is not None]
        rep = sum(1 for i in set(ids) if ids.count(i) > 1)
        want[p["page_id"]] = (p["data"] is not None, len(entries), unmatched, len(tagged), sum(place(e) == "" for e in tagged), rep)
    got = {r.page_id: tuple(r)[1:] for r in jobs.page_reconciliation(spark, tables).collect()}
    assert got == want
    # Round trip: concatenating a page's wire records, splitting and parsing
    # gives back every field.
    enc = jobs.encode_wire_records(spark, tables)
    in_order = F.array_sort(F.collect_list(F.struct("position", "value")))
    joined = enc.groupBy(F.col("page_id").alias("line_id")).agg(
        F.array_join(F.transform(in_order, lambda x: x["value"]), "").alias("value")
    )
    recs, rejects = split_concatenated_json(joined)
    assert rejects.count() == 0
    back = sorted(json.dumps(json.loads(r.record), sort_keys=True) for r in recs.collect())
    direct = sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in enc.collect())
    assert back == direct
    authors = {(r.page_id, r.position): r for r in jobs.lookup_author(spark, tables).collect()}
    for r in enc.collect():
        o = json.loads(r.value)
        assert set(o) == {"tweet_id", "tweet_text", "created_at", "location_name", "language", "author_name", "author_verified", "public_metrics"}
        a = authors[(r.page_id, r.position)]
        assert (o["tweet_id"], o["author_name"], o["author_verified"]) == (a.tweet_id, a.author_name, a.author_verified)
        assert set(json.loads(o["public_metrics"])) == {"retweet_count", "reply_count", "like_count", "quote_count"}


def test_topic_filter(spark, tables):
    import regex

    pat = regex.compile(r"(?<![\p{L}\p{N}_])data_engineer(?![\p{L}\p{N}_])", regex.IGNORECASE)
    want = set()
    for p in brute.table(tables, "search_pages"):
        for i, e in enumerate(p["data"] or []):
            if e is not None and e["text"] is not None and e["lang"] == "en" and pat.search(e["text"]):
                want.add((p["page_id"], i))
    got = {(r.page_id, r.position) for r in jobs.filter_topic_language(spark, tables).collect()}
    assert got == want


def test_approximations_within_bounds(spark, tables, latest):
    rows = brute.table(tables, "landing_archive")
    exact = collections.defaultdict(set)
    for r in rows:
        if None not in (r["year"], r["month"], r["day"], r["hour"]):
            exact[dt.datetime(r["year"], r["month"], r["day"], r["hour"])].add(r["author_name"])
    got = {r.hour_start: r.approx_authors for r in jobs.approx_distinct_authors_hourly(spark, tables).collect()}
    assert set(got) == set(exact)
    errs = sorted(abs(got[h] - len(a)) / len(a) for h, a in exact.items())
    assert errs[-1] <= 0.15 and errs[int(0.95 * (len(errs) - 1))] <= 0.05
    by_mode = collections.defaultdict(list)
    for p in latest:
        if p["like_count"] is not None:
            by_mode[p["work_location"]].append(p["like_count"])
    for r in jobs.approx_like_quantiles_by_work_mode(spark, tables).collect():
        vals = sorted(by_mode[r.work_location])
        n = len(vals)
        assert r.posts == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n
    sample = jobs.sampled_engagement_estimate(spark, tables).collect()
    assert sample and all(r.est_posts == 100 * r.sampled_posts for r in sample)


def test_jobs_that_learn_take_empty_tables(spark, tables, scratch):
    import tempfile

    from pulseline.sources import read_table
    from pulseline.streaming.jobs import run_streaming_hourly_engagement_late_cutoff

    empty = tempfile.mkdtemp(dir=scratch)
    for name in ("landing_archive", "landing_capture", "wire_lines"):
        read_table(spark, tables, name).limit(0).write.parquet(f"{empty}/{name}.parquet")
    for job in (jobs.topic_clusters, jobs.job_alert_text_classifier, jobs.near_duplicate_post_clusters,
                jobs.hourly_engagement_forecast, run_streaming_hourly_engagement_late_cutoff):
        found = job(spark, empty)
        assert found.count() == 0 and found.columns, job


def test_forecast_learns_a_daily_cycle(spark):
    from pulseline.operators.forecast import hourly_engagement_forecast

    # Made-up posts: one an hour, whose likes repeat every day.
    posts = spark.range(24 * 8).selectExpr(
        "date_format(timestamp'2025-06-07 00:00:00' + make_dt_interval(0, id), \"yyyy-MM-dd'T'HH:mm:ss'Z'\") AS created_at",
        "'Job Alert' AS tweet_type", "'Remote' AS work_location", "'hiring' AS tweet_text", "string(id) AS tweet_id",
        "int(pmod(id * 7, 24) * 10) AS like_count", "0 AS retweet_count", "0 AS reply_count", "0 AS quote_count",
        "2025 AS year", "6 AS month", "int(7 + id div 24) AS day", "int(id % 24) AS hour")
    rows = {r.work_location: r for r in hourly_engagement_forecast(posts).collect()}
    assert rows["Remote"].mean_error < rows["Remote"].last_hour_error / 5
    assert abs(rows["Remote"].forecast_likes) < 10


def test_backtest_sees_no_later_post(spark, data_root):
    """Errors follow from the forecasts made with the posts of earlier hours alone."""
    from pulseline.operators import forecast

    d = f"{data_root}/sf0.001"
    posts = jobs.latest_capture_per_post(spark, d).persist()
    every = forecast.tested(posts, 72)
    found = {(r.work_location, r._h): r for r in every.collect()}
    last = max(h for _, h in found)
    for h in (last - 71, last - 30):
        earlier = posts.where(forecast.hour_index_of_parts() < h)
        for r in forecast.forecasts(forecast.hourly_terms(earlier)).where("likes is null").collect():
            if r._h == h:  # the hour before had an alert
                assert r.forecast == pytest.approx(found[r.work_location, h].forecast)
    got = {r.work_location: r for r in jobs.hourly_engagement_forecast_backtest(spark, d).collect()}
    likes = {(r.work_location, r.hour_start): r.likes for r in jobs.hourly_calendar_fill(spark, d).collect()}
    hours = sorted({h for _, h in likes})
    for mode, r in got.items():
        naive = [abs(likes[mode, b] - likes[mode, a]) for a, b in zip(hours[-73:], hours[-72:])]
        model = [abs(x.forecast - x.likes) for (m, h), x in found.items() if m == mode and last - 72 <= h < last]
        assert (r.hours, r.naive_mae, r.forecast_mae) == (72, pytest.approx(sum(naive) / 72), pytest.approx(sum(model) / 72))
    assert len(got) == 4
    assert forecast.hourly_engagement_forecast_backtest(posts.limit(0)).count() == 0
    assert forecast.hourly_engagement_forecast(posts.limit(0)).count() == 0
    posts.unpersist()


def test_many_short_texts_are_dealt_out_by_length(spark, monkeypatch):
    from pulseline.operators import learning

    monkeypatch.setattr(learning, "TEXT_IN_A_TASK", 100)
    texts = spark.range(50).selectExpr("concat('post number ', id) AS tweet_text").coalesce(1)
    dealt = learning.in_even_parts(texts)
    assert dealt.rdd.getNumPartitions() == 7 and rows_of(dealt.collect()) == rows_of(texts.collect())
    assert learning.in_even_parts(texts.limit(5)).rdd.getNumPartitions() == 1


def test_topics_read_each_post_once(spark):
    from pulseline.operators.learning import topic_clusters

    # Made-up posts.
    posts = spark.range(40).selectExpr("concat('hiring ', if(id % 2 = 0, 'data engineer', 'night nurse')) AS tweet_text", "'Job Alert' AS tweet_type", "1 AS like_count")
    read, times = counting(spark)
    topics = topic_clusters(posts.withColumn("tweet_text", read("tweet_text")), k=2).collect()
    assert sum(r.posts for r in topics) == 40 and times.value == 40
