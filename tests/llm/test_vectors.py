import math

import numpy as np
from pyspark.sql import functions as F

from pulseline.llm import vectors
from pulseline.sources import read_table


def brute(rows, asked, k=10):
    good = {i: [math.floor(1024 * float(x)) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in filter(asked, good):
        scores = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
        out |= {(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)}
    return out


def test_equals_all_products(spark, data_root):
    table = read_table(spark, f"{data_root}/sf0.01", "embeddings")
    got = {tuple(r) for r in vectors.nearest_vectors(spark, f"{data_root}/sf0.01").collect()}
    assert got == brute([(r.vec_id, r.embedding) for r in table.collect()], lambda i: i % 100 == 0)


def test_ties_repeats_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 5)]) for i in range(900)]
    rows += [(i, [1.0] * 5) for i in range(900, 1300)] + [(1300, None), (1301, [1.0, None]), (1302, [float("nan")] * 5), (1303, [1.0]), (1304, [2.0]), (1305, []), (None, [1.0] * 5), (5, rows[5][1])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, score int").repartition(3)
    got = vectors.top_products(df, F.col("vec_id") % 7 == 0).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == brute(rows, lambda i: i % 7 == 0)
    assert vectors.top_products(df.limit(0), F.lit(True)).count() == 0
