import random

import numpy as np
import pyarrow as pa

from pulseline.llm import quality
from pulseline.sources import read_table


def brute(net, text):
    """The network's answer, window by window."""
    data = text.encode()
    tops = []
    for at in range(0, len(data), quality.CHUNK):
        windows = [[sum(net.filters[j][b][f] for j, b in enumerate((data + bytes(8))[i : i + quality.WIDTH])) for f in range(quality.FILTERS)] for i in range(at, min(at + quality.CHUNK, len(data)))]
        tops.append(np.tanh(np.max(windows, 0) + net.bias))
    mean = np.mean(tops, 0) if tops else np.zeros(quality.FILTERS)
    return 1 / (1 + np.exp(-(mean @ net.weights + net.offset)))


def test_scores_the_whole_text():
    rng = random.Random(1)
    texts = ["".join(rng.choices("abc d.é|*", k=n)) for n in (1, 5, 300, 700)]
    net = quality.fit(texts * 4, [0, 1, 0, 1] * 4, epochs=2)
    texts += ["", "é"]
    together = net.score(pa.array([*texts, None]), net.pairs())
    for text, got in zip([*texts, ""], together):
        assert abs(got - brute(net, text)) < 1e-5


def test_held_out_accuracy(spark, data_root):
    docs, labels = (read_table(spark, f"{data_root}/sf0.1", t) for t in ("documents", "labels"))
    rows = quality.quality_scores(spark, f"{data_root}/sf0.1").join(labels, "doc_id").where("held_out").collect()
    right = sum(r.predicted == r.quality for r in rows) / len(rows)
    assert right > 0.97
    assert sum(r.predicted == 0 for r in rows if r.quality == 1) <= 0.01 * len(rows)


def test_odd_rows(spark):
    # Made-up rows: nulls, repeats, an odd label and a clashing column.
    docs = spark.createDataFrame([(1, "good text", 0.5), (1, "good text", 0.5), (2, None, 0.5), (None, "", 0.5)], "doc_id long, text string, score double")
    for rows in ([], [(1, None), (2, 7), (None, 1)], [(2, 0), (2, 1), (1, 1)]):
        net = quality.train(docs, spark.createDataFrame(rows, "doc_id long, quality int"))
        got = [r.score for r in quality.score(docs, net).collect()]
        assert len(got) == 4 and all(0 <= s <= 1 for s in got)
    assert quality.score(docs.limit(0), net).count() == 0
