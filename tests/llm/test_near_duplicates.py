import random
import re

import pytest

from pulseline.llm import near_duplicates as nd
from pulseline.sources import read_table


def brute(rows, width, percent):
    """All pairs of sets, then a search from the smallest id."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    near, where = {i: [] for i in sets}, {}
    for i, a in sets.items():
        for gram in a:
            where.setdefault(gram, []).append(i)
    for i, a in sets.items():
        for j in {j for gram in a for j in where[gram] if j > i}:
            if 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                near[i].append(j)
                near[j].append(i)
    out = {}
    for i in sorted(sets):
        todo = [i]
        while todo:
            j = todo.pop()
            if j not in out:
                out[j] = i
                todo += near[j]
    return {i: (len(sets[i]), out[i]) for i in sets}


def variants(rng, count):
    """Made-up documents: drifting copies of a few texts, with ties at the threshold."""
    words = [f"w{i}" for i in range(60)] + ["É", "é", "A", "a"]
    bases = [rng.choices(words, k=n) for n in (3, 20, 23, 40, 41, 200)]
    rows = []
    for i in range(count):
        text = list(rng.choice(bases))
        for _ in range(rng.randint(0, 4)):
            k = rng.randrange(len(text) or 1)
            text[k : k + 1] = rng.choice([[], [rng.choice(words)], [*text[k : k + 1], rng.choice(words)]])
        if rng.random() < 0.3:
            bases.append(text)  # copies of copies make long chains
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(text)))
    return rows


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_equals_all_pairs(spark, width, percent):
    rows = variants(random.Random(width), 400) + [(1000, None), (1001, ""), (1002, " \n"), (1003, "two words"), (1004, "TWO words"), (1005, "two words two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n", "2 as component")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(docs, width, percent).collect()}
    assert got == brute(rows, width, percent)


def test_equals_all_pairs_on_documents(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.01", "documents")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.similar_documents(spark, f"{data_root}/sf0.01").collect()}
    assert got == brute([(r.doc_id, r.text) for r in docs.collect()], 4, 85)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicates(empty).count() == 0
    rows = [(1, "one two three four five six"), (1, "one two three four five six"), (None, "one two three four five six"), (2, "One two three four five six")]
    got = sorted((str(r.doc_id), r.component_id) for r in nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [("1", 1), ("1", 1), ("2", 1), ("None", None)]
