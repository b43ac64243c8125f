import random
from datetime import datetime, timedelta

from pulseline.llm import url_filters

START = datetime(2024, 1, 30)
CAPTURES = "page_id long, url string, fetched_at timestamp, list string"
CHANGES = "list string, domain string, changed_at timestamp, action string, month int"


def on_list(changes, name, domain, time):
    told = [(t, a == "remove") for n, d, t, a in changes if (n, d) == (name, domain) and t <= time]
    return bool(told) and not max(told)[1]


def test_equals_a_replay_of_the_lists(spark):
    rng = random.Random(4)
    hosts = ["a.example.org", "b.a.example.org", "example.org", "x.example.net", "notexample.org"]
    moment = lambda: START + timedelta(hours=rng.randrange(24 * 100))
    changes = [(rng.choice("pq"), rng.choice(hosts), moment(), rng.choice(["add", "remove"])) for _ in range(60)]
    pages = [(i, rng.choice(hosts), moment()) for i in range(400)] + [(900 + i, h, t) for i, (_, h, t, _) in enumerate(changes)]
    rows = [(i, f"https://me:pw@{h.upper()}:80/p?x=http://example.org", t, "") for i, h, t in pages]
    got = {r.page_id: r for r in url_filters.filter_captures(spark.createDataFrame(rows, CAPTURES), spark.createDataFrame([(*c, 1) for c in changes], CHANGES)).collect()}
    assert len(got) == len(pages)
    for i, h, t in pages:
        above = [h.split(".", k)[-1] for k in range(h.count(".") + 1)]
        assert got[i].lists == [n for n in "pq" if any(on_list(changes, n, d, t) for d in above)], (h, t)
        assert got[i].host == h and got[i].blocked == bool(got[i].lists)


def test_odd_rows(spark):
    pages = [(1, None, START, ""), (2, "no address", START, ""), (3, "http://example.org/", None, ""), (None, "http://example.org/", START, ""), (4, "http://example.org/", START, ""), (4, "http://example.org/", START, "")]
    changes = [("p", "example.org", START, None, 1), ("p", None, START, "add", 1), (None, "example.org", START, "add", 1), ("q", "example.org", None, "add", 1)]
    pages, changes = spark.createDataFrame(pages, CAPTURES), spark.createDataFrame(changes, CHANGES)
    got = sorted((str(r.page_id), r.lists) for r in url_filters.filter_captures(pages, changes).collect())
    assert got == [("1", []), ("2", []), ("3", []), ("4", ["p"]), ("None", ["p"])]
    assert url_filters.filter_captures(pages.limit(0), changes).count() == 0
    assert not any(r.blocked for r in url_filters.filter_captures(pages, changes.limit(0)).collect())


def test_addresses_of_one_id_and_time_are_judged_apart(spark):
    urls = ["http://a.example.net/", "http://example.org/", None]
    pages = spark.createDataFrame([(None, u, START, "") for u in urls], CAPTURES)
    changes = spark.createDataFrame([("p", "example.org", START, "add", 1)], CHANGES)
    got = {r.url: r.blocked for r in url_filters.filter_captures(pages, changes).collect()}
    assert got == {urls[0]: False, urls[1]: True, None: False}
