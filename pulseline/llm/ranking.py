"""Ranked lexical search over all documents, exact, for batches of queries.

Every document has a sketch: its terms are hashed to places, and each place keeps
the largest number of occurrences of any term there. A term looked up at its
places can thus only seem more frequent than it is, so a sketch bounds the
document's score for any query from above.

The documents with the highest bounds for a query are scored first, by their
texts. Their k-th best score is the threshold: only documents whose bound reaches
it are scored as well. All others are never read again."""

import math
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseline.llm.batches import joined_bytes, pieces
from pulseline.llm.tables import written
from pulseline.sources import read_table

SPREAD = 4  # places for each distinct term, at least, in each of the layers
LAYERS = 3
LEVELS = np.array([0, 1, 4])  # most occurrences at each level; the last level has no end
QUERY_BLOCK = 512
CELLS = 1 << 21

# Bytes of terms stay, with A-Z in lower case; all others part them.
TERM = np.arange(256, dtype=np.uint8)
TERM[65:91] += 32
TERM[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts in order, and the number of the text of each."""
    data, offsets = joined_bytes(texts)
    spaced = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(TERM[data]))
    words = pc.split_pattern(spaced, " ")
    terms, at = words.flatten(), np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
    some = pc.not_equal(terms, "")
    return terms.filter(some).cast(pa.string()), at[some.to_numpy(zero_copy_only=False)]


def occurrences(at: np.ndarray, codes: np.ndarray, n_codes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term code and number of occurrences, for each distinct pair."""
    pairs, counts = np.unique(at * n_codes + codes, return_counts=True)
    return pairs // n_codes, pairs % n_codes, counts


def places(terms: pa.Array) -> np.ndarray:
    """Three independent hashes of each term, one for each layer."""
    x = np.array([crc32(t) for t in terms.cast(pa.binary()).to_pylist()], np.uint64)
    return np.stack([(x * np.uint64(odd) >> np.uint64(24)).astype(np.int64) for odd in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)])


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, number ``n`` of terms, and ``sketch`` of each text with terms:
    ``LAYERS`` rows of places, a power of two each, with two bits a place."""

    def run(batches):
        for part in pieces(batches):
            terms, at = terms_of(part["text"])
            coded = terms.dictionary_encode()
            doc, code, count = occurrences(at, coded.indices.to_numpy(), len(coded.dictionary))
            distinct = np.bincount(doc, minlength=len(part))
            width = np.exp2(np.ceil(np.log2(np.maximum(distinct, 1) * SPREAD))).astype(np.int64)
            ends = np.cumsum(width * LAYERS)
            cells, level = np.zeros(ends[-1], np.uint8), np.searchsorted(LEVELS, count).astype(np.uint8)
            for layer, hashed in enumerate(places(coded.dictionary)):
                place = ends[doc] - (LAYERS - layer) * width[doc] + (hashed[code] & (width[doc] - 1))
                np.maximum.at(cells, place, level)
            packed = np.bitwise_or.reduce(cells.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8), axis=1)
            starts = np.concatenate([[0], ends]) // 4
            sketch = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(starts), pa.py_buffer(packed)])
            n = np.bincount(at, minlength=len(part))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(n), sketch.cast(pa.binary())], ["doc_id", "n", "sketch"]).filter(pa.array(n > 0))

    return docs.mapInArrow(run, "doc_id long, n long, sketch binary")


def document_counts(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    """In how many documents each of the terms stands."""

    def run(batches):
        counts = np.zeros(len(terms), np.int64)
        for part in pieces(batches):
            _, code, _, _ = looked_up(part["text"], terms)
            counts += np.bincount(code, minlength=len(terms))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(counts)), pa.array(counts[counts > 0])], ["term", "n"])

    found = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(terms), np.int64)
    out[found["term"].to_numpy()] = found["n"].to_numpy()
    return out


def looked_up(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, ...]:
    """Text, term and number of occurrences, for those of the ``terms`` that stand
    there; and the number of all terms of each text."""
    words, at = terms_of(texts)
    code = pc.index_in(words, value_set=terms)
    known = code.is_valid().to_numpy(zero_copy_only=False)
    return *occurrences(at[known], code.drop_null().to_numpy().astype(np.int64), len(terms)), np.bincount(at, minlength=len(texts))


class Queries:
    """A block of queries, ready to score documents once ``weigh`` has told how
    rare their terms are."""

    def __init__(self, texts: pa.Array):
        terms, at = terms_of(texts)
        coded = terms.dictionary_encode()
        self.terms, self.places = coded.dictionary, places(coded.dictionary)
        query, term, repeats = occurrences(at, coded.indices.to_numpy(), len(self.terms))
        cuts = np.searchsorted(query, np.arange(len(texts) + 1))
        self.parts = [(term[a:b], repeats[a:b]) for a, b in zip(cuts, cuts[1:])]

    def weigh(self, n_docs: int, n_terms: int, holding: np.ndarray) -> None:
        """By the corpus: its documents with terms, all their terms, and the number
        of documents that hold each of the queries' terms."""
        self.n_docs, self.n_terms = n_docs, n_terms
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
        self.parts = [(term, repeats * weights[term]) for term, repeats in self.parts]

    def impact(self, count: np.ndarray, n: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * count // (1000 * count + 12 * (75 + 25 * n * self.n_docs // self.n_terms))

    def scores(self, impacts: np.ndarray) -> np.ndarray:
        """Of each query and document, from the impact of each term in each
        document. Sums of whole numbers are exact in doubles up to 2**53."""
        out = np.zeros((len(self.parts), impacts.shape[1]), np.int64)
        for row, (term, weights) in zip(out, self.parts):
            kind = np.float64 if weights.sum() < 2**53 // 10**6 else np.int64
            row[:] = weights.astype(kind) @ impacts[term].astype(kind)
        return out

    def bounds(self, batch: pa.RecordBatch):
        """Ids of documents, and the most that each query can score there."""
        ids, n = batch["doc_id"].to_numpy(), batch["n"].to_numpy()
        sizes = pc.binary_length(batch["sketch"]).to_numpy()
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            step = max(1, CELLS // max(len(self.terms), 4 * size))
            for some in (same[i : i + step] for i in range(0, len(same), step)):
                packed = np.frombuffer(b"".join(batch["sketch"].take(pa.array(some)).to_pylist()), np.uint8).reshape(len(some), size, 1)
                layers = (packed >> np.array([0, 2, 4, 6], np.uint8) & 3).reshape(len(some), LAYERS, -1).transpose(1, 2, 0)
                level = np.minimum.reduce([layer[at & (len(layer) - 1)] for layer, at in zip(np.ascontiguousarray(layers), self.places)])
                most = np.stack([*(self.impact(count, n[some]) for count in LEVELS), np.full(len(some), 1_000_000)]).astype(np.float64)
                yield ids[some], self.scores(np.take_along_axis(most, level, axis=0))

    def exact(self, batch: pa.RecordBatch):
        """Ids of documents, and their scores for each query."""
        step = max(1, CELLS // max(len(self.terms), 1))
        for part in pieces(batch.slice(i, step) for i in range(0, len(batch), step)):
            doc, term, count, n = looked_up(part["text"], self.terms)
            impacts = np.zeros((len(self.terms), len(part)))
            impacts[term, doc] = self.impact(count, n[doc])
            yield part["doc_id"].to_numpy(), self.scores(impacts)


class Best:
    """The ``k`` highest positive scores of each query; ties go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k, self.held, self.least = k, [(np.zeros(0, np.int64),) * 2] * queries, np.ones(queries, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least[:, None]
        for q in np.flatnonzero(good.any(1)):
            i, s = np.concatenate([self.held[q][0], ids[good[q]]]), np.concatenate([self.held[q][1], scores[q][good[q]]])
            first = np.lexsort((i, -s))[: self.k]
            self.held[q] = i[first], s[first]
            if len(first) == self.k:
                self.least[q] = self.held[q][1][-1]

    def rows(self) -> pa.RecordBatch:
        counts = [len(ids) for ids, _ in self.held]
        columns = [np.repeat(np.arange(len(counts)), counts), *map(np.concatenate, zip(*self.held, (np.zeros(0, np.int64),) * 2))]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query", "doc_id", "score"])


def best(rows: DataFrame, scored, queries: int, k: int) -> DataFrame:
    """The ``k`` best rows of each query by the scores that ``scored`` gives for a
    batch: ``query``, ``rank`` from 1, ``doc_id`` and ``score``."""

    def run(batches):
        kept = Best(queries, k)
        for batch in batches:
            for ids, scores in scored(batch):
                kept.add(ids, scores)
        yield kept.rows()

    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return rows.mapInArrow(run, "query long, doc_id long, score long").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def reaching(index: DataFrame, queries: Queries, least: np.ndarray, last: np.ndarray) -> DataFrame:
    """``doc_id`` of documents whose bound for some query is above the score
    ``least``, or equal to it with an id up to ``last``."""

    def run(batches):
        for batch in batches:
            for ids, bounds in queries.bounds(batch):
                near = (bounds > least[:, None]) | (bounds == least[:, None]) & (ids <= last[:, None])
                yield pa.RecordBatch.from_arrays([pa.array(ids[near.any(0)])], ["doc_id"])

    return index.mapInArrow(run, "doc_id long")


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """For each item the ``k`` documents that score highest: ``item_id``, ``rank``
    from 1, ``doc_id`` and ``score``; ties go to the smaller ``doc_id``, and a
    score of 0 has no rank.

    A rare term weighs more than a frequent one, repeats in a document count less
    and less, and a long document needs more of them. Texts without terms, null
    ones and documents without ``doc_id`` take no part. Rows that repeat an id are
    documents of their own; equal rows of ``items`` are asked once. Items go to the
    tasks in blocks of about ``QUERY_BLOCK``; a block is done before the next is
    read."""
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select("item_id", "text").distinct()
    index = written(sketches(docs), "sketches")
    n_docs, n_terms = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    blocks, out = items.count() // QUERY_BLOCK + 1, None
    for block in range(blocks):
        asked = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        found = written(search_block(docs, index, n_docs, n_terms, asked, k), "ranked")
        out = found if out is None else out.union(found)
    return out


def search_block(docs: DataFrame, index: DataFrame, n_docs: int, n_terms: int, asked: pa.Table, k: int) -> DataFrame:
    texts = pa.concat_arrays([pa.array([], pa.string()), *asked["text"].chunks])
    queries, count = Queries(texts), len(texts)
    names = docs.sparkSession.createDataFrame(asked.select(["item_id"]).append_column("query", pa.array(np.arange(count))))
    queries.weigh(n_docs, max(n_terms, 1), document_counts(docs, queries.terms))

    def scored(chosen: DataFrame) -> DataFrame:
        return best(docs.join(chosen, "doc_id", "left_semi"), queries.exact, count, k)

    first = best(index, queries.bounds, count, k).select("doc_id").distinct()
    lowest = scored(first).where(F.col("rank") == k).toArrow()
    least, last = np.ones(count, np.int64), np.full(count, np.iinfo(np.int64).max)
    at = lowest["query"].to_numpy()
    least[at], last[at] = lowest["score"].to_numpy(), lowest["doc_id"].to_numpy()
    ranked = scored(reaching(index, queries, least, last).distinct())
    return ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
