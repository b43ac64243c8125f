import hashlib
import random

from pulseline.llm import repeats
from pulseline.sources import read_table


def brute(rows, length=100):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            piece = data[at : at + length]
            if piece in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(piece)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def found(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in df.collect()}


def test_equals_all_windows(spark):
    # Made-up texts: passages of about the least length, overlaps, periods, odd bytes.
    rng = random.Random(6)
    passages = ["".join(rng.choices("abé ", k=n)) for n in (60, 80, 99, 100, 101, 130, 300)] + ["a" * 250, "ab" * 120]
    rows = []
    for i in range(150):
        parts = []
        for _ in range(rng.randint(0, 5)):
            p = rng.choice(passages)
            parts += [p[rng.randint(0, 5) :], "".join(rng.choices("xyz", k=rng.randint(0, 30)))]
        rows.append((i, "".join(parts)))
    rows += [(200, None), (201, "")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, at int").repartition(5)
    assert found(repeats.remove_repeats(docs)) == brute(rows)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
    odd = spark.createDataFrame([(1, "q" * 99 + "r"), (1, "q" * 99 + "r"), (None, "q" * 99 + "r")], "doc_id long, text string")
    assert [r.n_removed for r in repeats.remove_repeats(odd).collect()] == [0, 0, 0]


def test_equals_all_windows_on_documents(spark, data_root):
    rows = [(r.doc_id, r.text) for r in read_table(spark, f"{data_root}/sf0.001", "documents").collect()]
    assert found(repeats.repeated_passages(spark, f"{data_root}/sf0.001")) == brute(rows)
