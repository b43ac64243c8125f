import math
import random
import re
from collections import Counter

from pulseline.llm import ranking
from pulseline.sources import read_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, k):
    counted = [(i, Counter(terms(text))) for i, text in docs if i is not None and terms(text)]
    n_docs, n_terms = len(counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = set()
    for item_id, text in set(items):
        asked = [(t, math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))) for t in terms(text)]
        found = []
        for i, c in counted:
            m = 75 + 25 * sum(c.values()) * n_docs // n_terms
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, w in asked)
            if score > 0:
                found.append((-score, i))
        out |= {(item_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], 1)}
    return out


def test_equals_scores_of_all_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, items = (read_table(spark, folder, t) for t in ("documents", "benchmark"))
    want = brute([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()], 20)
    assert {tuple(r) for r in ranking.ranked_documents(spark, folder).collect()} == want


def test_ties_repeats_and_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(ranking, "QUERY_BLOCK", 7)  # several blocks
    rng = random.Random(5)
    words = [f"w{i}" for i in range(80)] + ["École", "école", "it's", "漢字"]
    text = lambda n: " ".join(words[int(len(words) * rng.random() ** 2)] for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 40, 300]))) for i in range(300)]
    docs += [(i, "W1 w2, w3 w70") for i in range(400, 480)]  # one large group of copies
    docs += [(500, None), (501, ""), (502, " .,"), (503, "w79 " * 50_000), (None, "w1 w2"), (7, docs[7][1]), (7, "w1")]
    items = [(i, text(rng.randint(1, 12))) for i in range(25)] + [(90, None), (91, "nowhere"), (92, "w3 W70 w3"), (92, "w3 W70 w3"), (None, "w5")]
    docs_df = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, n int, query int").repartition(4)
    items_df = spark.createDataFrame([(*i, 3) for i in items], "item_id long, text string, doc_id int")
    got = [tuple(r) for r in ranking.search(docs_df, items_df, 20).collect()]
    assert len(got) == len(set(got)) and set(got) == brute(docs, items, 20)
    assert ranking.search(docs_df.limit(0), items_df).count() == 0
    assert ranking.search(docs_df, items_df.limit(0)).count() == 0


def test_bounds_rule_documents_out(spark, data_root):
    """Sketches would be of no use if most documents had to be read again."""
    docs, items = (read_table(spark, f"{data_root}/sf0.1", t) for t in ("documents", "benchmark"))
    index = ranking.sketches(docs.select("doc_id", "text")).persist()
    queries = ranking.Queries(items.select("text").toArrow()["text"].combine_chunks().slice(0, 1))
    n_docs, n_terms = index.count(), index.groupBy().sum("n").first()[0]
    queries.weigh(n_docs, n_terms, ranking.document_counts(docs, queries.terms))
    lowest = ranking.best(docs.select("doc_id", "text"), queries.exact, 1, 20).where("rank = 20").first()
    ids = ranking.reaching(index, queries, *(ranking.np.array([x]) for x in (lowest.score, lowest.doc_id)))
    assert 20 <= ids.count() < n_docs / 10
    index.unpersist()
