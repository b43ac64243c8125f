import io
import os
import zlib

import numpy as np
import pytest

from pulseline.llm import token_files
from pulseline.sources import read_table

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_files = pytest.mark.skipif(not os.path.isfile(PATH), reason="needs the vocabulary files")


@pytest.mark.parametrize("high", [1, 2, 300, 2**16, 2**31, 2**32])
@pytest.mark.parametrize("count", [1, 7, 8192])
def test_blocks_come_back(high, count):
    rng = np.random.default_rng(count)
    few = rng.integers(0, max(high // 1000, 1), count)
    ids = np.where(rng.random(count) < 0.01, rng.integers(0, high, count), few).astype(np.uint32)
    for values in (ids, np.full(count, high - 1, np.uint32)):
        packed = token_files.pack_block(values)
        assert token_files.unpack_block(packed, count).tolist() == values.tolist()
    assert len(packed) == token_files.HEAD.size  # equal ids take no bits


def test_a_document_is_read_alone():
    class File(io.BytesIO):
        def size(self):
            return len(self.getvalue())

    rng = np.random.default_rng(1)
    docs = [rng.integers(0, 50_000, n) for n in (0, 3, 20_000, 1, 8192, 0, 50)]
    file = File()
    writer = token_files.Writer(file)
    for i in range(0, len(docs), 2):
        some = docs[i : i + 2]
        writer.add(np.arange(i, i + len(some)), np.concatenate(some), np.cumsum([0, *map(len, some)])[:-1])
    writer.close()
    reader = token_files.Reader(file)
    assert reader.docs.tolist() == list(range(7))
    for i, ids in enumerate(docs):
        assert reader.ids(reader.firsts[i], reader.firsts[i + 1]).tolist() == ids.tolist()
    file.truncate(file.size() - 1)
    with pytest.raises(ValueError):
        token_files.Reader(file)


def expected(rows):
    from tokenizers import Tokenizer

    whole, start, out = Tokenizer.from_file(PATH), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        out.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return out


def digests(found):
    return sorted((r.doc_id, r.start, len(r.ids) // 4, zlib.crc32(r.ids)) for r in found.collect())


@needs_files
def test_odd_documents_come_back_in_order(spark, scratch):
    texts = ["", None, "two words", "word " * 30_000, "École 漢字 🙂🙂 it's, x)."]
    rows = [(7 * i % 40 - 5, texts[i % 5]) for i in range(40)] + [(3, "again"), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "1 as ids", "2 as path").repartition(5)
    files = token_files.write(docs, f"file:{scratch}/odd-tokens", PATH, end_id=2)
    assert digests(token_files.read(files, f"file:{scratch}/odd-tokens")) == sorted(expected(rows))
    none = token_files.write(docs.limit(0), f"file:{scratch}/no-tokens", PATH, end_id=2)
    assert token_files.read(none, f"file:{scratch}/no-tokens").count() == 0
    nameless = spark.createDataFrame([(None, "a b"), (1, "c")], docs.select("doc_id", "text").schema)
    files = token_files.write(nameless, f"file:{scratch}/nameless", PATH, end_id=2)
    assert [(r.doc_id, r.start) for r in token_files.read(files, f"file:{scratch}/nameless").orderBy("start").collect()] == [(None, 0), (1, 3)]


@needs_files
def test_equals_the_tokenizer_on_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()]
    got = [tuple(r) for r in token_files.stored_tokens(spark, folder).orderBy("doc_id").collect()]
    assert got == expected(rows)
