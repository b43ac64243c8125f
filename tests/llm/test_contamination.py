import random

from pulseline.llm import contamination as c

ITEM = "The quick brown fox jumps over the lazy dog while seven wizards quietly mix a jug of blue ink, then leave."


def distance_within(item, text):
    """Least edit distance of the item to any piece of the text, by the table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def edited(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        i = rng.randrange(len(chars))
        chars[i : i + 1] = rng.choice([[], ["q"], [chars[i], "z"]])
    return "".join(chars)


def test_finds_exactly_what_lies_within_the_budget():
    rng = random.Random(5)
    item = c.words_only(ITEM)
    automaton, ready = c.searcher([(7, item)], 0.05)
    budget = ready[0][1].budget
    assert budget == 5
    for _ in range(300):
        copy = edited(rng, item, rng.randint(0, 9))
        text = " ".join(["some words before it"] * rng.randint(0, 3) + [copy] + ["and words that follow"] * rng.randint(0, 3))
        least = distance_within(item, text)
        found = c.leaks(text, automaton, ready)
        assert bool(found) == (least <= budget), (copy, least)
        if found:
            assert len(found) == 1 and found[0][3] == least


def test_a_common_opening_costs_no_comparisons(monkeypatch):
    """Made-up questions that begin and end alike; edited copies are still found."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randint(3, 9)))
    question = lambda: " ".join(["which of the following statements is true about", *[word() for _ in range(16)], "choose one answer"])
    items = [(i, question()) for i in range(500)]
    automaton, ready = c.searcher(items, 0.05)
    compared, find = [], c.Item.find
    monkeypatch.setattr(c.Item, "find", lambda *a: compared.append(1) or find(*a))
    assert c.leaks("which of the following statements is true about cats choose one answer", automaton, ready) == []
    assert not compared
    for item_id, text in items[::10]:
        copy = edited(rng, text, rng.randint(0, 9))
        found = c.leaks("so " + copy + " then", automaton, ready)
        assert [f[0] for f in found] == [item_id] * (distance_within(text, copy) <= int(len(text) * 0.05))


def test_table(spark):
    # Made-up rows: an edited copy, the item twice in a text, short items, nulls.
    docs = [(1, f"Intro. {ITEM.upper()} Outro."), (2, ITEM.replace("quick", "quack") + " And again: " + ITEM), (3, None), (4, ""), (5, "the quick brown fox"), (1, ITEM)]
    items = [(10, ITEM), (11, ITEM.lower()), (12, "fox"), (13, None), (14, "")]
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item_id")
    items = spark.createDataFrame(items, "item_id long, text string")
    for block_chars in (8_000_000, 50):
        got = sorted(tuple(r) for r in c.find_contamination(docs, items, block_chars=block_chars).collect())
        assert [r[:3] for r in got] == [(1, 10, 0), (1, 10, 1), (2, 10, 0), (2, 10, 23)]
        assert {r[3] for r in got} == {21}
    assert c.find_contamination(docs, items.limit(0)).count() == 0
    assert c.find_contamination(docs.limit(0), items).count() == 0


def test_items_without_spaces_and_short_items(spark, tmp_path):
    # Made-up rows: a Chinese item inside a longer sentence, and items of a word or two.
    chinese = "小船在清晨离开了安静的港口"
    docs = spark.createDataFrame([(1, f"他说{chinese}然后回家"), (2, "A blue kettle, and kettles."), (3, "nothing here")], "doc_id long, text string")
    items = spark.createDataFrame([(10, chinese), (11, "Blue kettle"), (12, "kettle"), (13, None), (14, ""), (15, "?!")], "item_id long, text string")
    assert [r.doc_id for r in c.without_leaks(docs, items).orderBy("doc_id").collect()] == [2, 3]
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    found = sorted((r.doc_id, r.item_id, r.distance) for r in c.benchmark_leaks(spark, str(tmp_path)).collect())
    assert found == [(1, 10, 0), (2, 11, 0), (2, 12, 0)]
