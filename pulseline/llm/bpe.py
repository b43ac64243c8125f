"""Byte-pair encoding of whole texts through a table of distinct words, and
decoding through a table of pieces.

A text is cut at spaces and line feeds, which no token crosses. Each Spark task
keeps a table of the distinct words that it has met, encodes every word once, and
takes the ids back to the places where the words stand. Decoding looks every id up
in the vocabulary's table of pieces, without leaving the JVM. Nothing is shuffled."""

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseline.llm.batches import pieces
from pulseline.sources import read_table

WORDS_AT_ONCE = 256
WORDS_KEPT = 400_000
MARKS = ".,;:!?"
PLAIN = rf"^\p{{L}}+[{MARKS}]?$"


def load_tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


class WordTable:
    """The distinct words met so far, each encoded once. A full table starts anew."""

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        suffix = json.loads(definition)["model"].get("end_of_word_suffix") or "\n"
        vocab = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocab.items() if piece.endswith(suffix)]] = True
        self.clear()

    def clear(self) -> None:
        self.words, self.ids, self.offsets = pa.array([], pa.string()), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids back to back, and the offsets where each text starts."""
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        starts = words.offsets.to_numpy()
        met = words.flatten().dictionary_encode()
        if len(self.words) > WORDS_KEPT:
            self.clear()
        at = pc.index_in(met.dictionary, value_set=self.words).fill_null(-1).to_numpy().copy()
        new = np.flatnonzero(at < 0)
        plain = pc.match_substring_regex(met.dictionary.take(new), PLAIN).to_numpy(zero_copy_only=False)
        for which, encode in ((new[plain], self.together), (new[~plain], self.alone)):
            at[which] = len(self.words) + np.arange(len(which))
            self.add(met.dictionary.take(which), encode)
        at = at[met.indices.to_numpy()]
        ends = np.concatenate([[0], np.cumsum(self.offsets[at + 1] - self.offsets[at])])
        ids = self.ids[np.repeat(self.offsets[at] - ends[:-1], np.diff(ends)) + np.arange(ends[-1])]
        return ids, ends[starts - starts[0]]

    def add(self, words: pa.Array, encode) -> None:
        found = [encode(words.slice(i, WORDS_AT_ONCE).to_pylist()) for i in range(0, len(words), WORDS_AT_ONCE)]
        self.words = pa.concat_arrays([self.words, words])
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in found)])
        self.offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(self.offsets), *(sizes for _, sizes in found)]))])

    def together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words, and how many each has. The words are encoded as one text,
        which takes less time, and told apart by the pieces that end a word: one
        for letters, one more for a mark behind them."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.int32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        parts = np.cumsum([2 if w[-1] in MARKS else 1 for w in words])
        return (ids, np.diff(ends[parts - 1], prepend=0)) if len(ends) == parts[-1] else self.alone(words)

    def alone(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.int32), np.array([len(ids) for ids in found], np.int64)


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row of ``docs``, as the
    tokenizer file encodes the whole ``text`` without added special tokens.

    A null or empty text has no ids. Repeated rows stay repeated; columns other
    than ``doc_id`` and ``text`` are not read."""
    definition = read_definition(tokenizer_path)

    def run(batches):
        table = WordTable(definition)
        for part in pieces(batches):
            ids, offsets = table.encode(part["text"])
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """Adds ``decoded`` to rows of ``doc_id`` and ``ids``: the ids' pieces with
    one space between, as a tokenizer without a decoder step writes them. Ids
    that are null or outside the vocabulary add nothing; null ids give an empty
    text."""
    tokenizer = load_tokenizer(read_definition(tokenizer_path))
    pieces_by_id = [tokenizer.id_to_token(i) for i in range(max(tokenizer.get_vocab().values()) + 1)]
    table = F.from_json(F.lit(json.dumps(pieces_by_id)), "array<string>")
    ids = F.coalesce("ids", F.array().cast("array<int>"))
    return tokens.select("doc_id", ids.alias("ids"), F.array_join(F.transform(ids, lambda i: F.get(table, i)), " ").alias("decoded"))


def digests(tokens: DataFrame) -> DataFrame:
    """Per encoded and decoded document, its token count and SHA-256 digests of
    the ids (decimal, one space between) and of the decoded text."""
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes and decodes every document with the word-level BPE vocabulary in
    the folder that TOKENIZER_DIR names, and returns the digests, by which two
    runs or two engines can be compared without keeping the tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return digests(decode(encode(read_table(spark, tables_dir, "documents"), path), path))
