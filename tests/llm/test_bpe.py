import hashlib
import os

import pytest

from pulseline.llm import bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")

# Made-up texts that mix scripts, control strings and odd white space.
TEXTS = [
    "It's the Reader's copy, isn't it?",
    "two  spaces\n\nand\tlines\r\n end ",
    "Straße ÉCOLE école ΣΑΣ 漢字 🙂🙂 x y z\x1cq\x85r",
    "a<|endoftext|>b <|startoftext|> <|endof text|>",
    "",
    None,
    " ",
    "word " * 30000,
    "It's the Reader's copy, isn't it?",
    "1234567 3.14 --- ***!!!'s 's'",
]


@pytest.mark.skipif(not os.path.isfile(PATH), reason="needs the vocabulary files")
def test_matches_the_tokenizer_on_whole_texts(spark):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(PATH)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string").repartition(3)
    encoded = bpe.encode(docs, PATH)
    got = {r.doc_id: r for r in bpe.decode(encoded, PATH).collect()}
    digest = {r.doc_id: r for r in bpe.digests(bpe.decode(encoded, PATH)).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids
        assert got[i].decoded == whole.decode(ids, skip_special_tokens=False)
        assert digest[i].n_tokens == len(ids)
        assert digest[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


@pytest.mark.skipif(not os.path.isfile(PATH), reason="needs the vocabulary files")
def test_empty_table_and_odd_ids(spark):
    assert bpe.encode(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
    odd = spark.createDataFrame([(1, [320, None, 10**6, 320]), (2, None)], "doc_id long, ids array<int>")
    got = {r.doc_id: r.decoded for r in bpe.decode(odd, PATH).collect()}
    assert got[1].count(" ") == 1 and got[2] == ""
