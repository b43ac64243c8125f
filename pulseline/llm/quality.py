"""A text-quality classifier: a small convolutional network over raw bytes.

Learned filters, six bytes wide, slide over the whole document in overlapping
chunks. Each filter keeps its strongest answer in a chunk (max-pooling); the
chunks' answers are averaged and weighed into one probability. The network is
fitted with numpy on a bounded sample of labelled documents, and scores every
document in the tasks that read it."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseline.llm.batches import joined_bytes, pieces
from pulseline.sources import read_table

WIDTH = 6
FILTERS = 8
CHUNK = 256
SAMPLE_ROWS = 3000
SAMPLE_BYTES = 20_000
EPOCHS = 12
SCORE_BYTES = 1 << 19


class Network:
    """filters: one weight for each place in the window, byte and filter."""

    def __init__(self, filters: np.ndarray, bias: np.ndarray, weights: np.ndarray, offset: float):
        self.filters, self.bias, self.weights, self.offset = filters, bias, weights, offset

    def pairs(self) -> np.ndarray:
        """The filters' answers to each pair of neighbouring bytes, so that a
        window takes three look-ups."""
        first, second = self.filters[0::2], self.filters[1::2]
        return (first[:, None, :, :] + second[:, :, None, :]).reshape(WIDTH // 2, 65536, FILTERS)

    def score(self, texts: pa.Array, pairs: np.ndarray) -> np.ndarray:
        """The probability of good quality for each whole text."""
        data, begins, ends = spaced_bytes(texts)
        windows, owners = chunks(begins, ends)
        total = np.zeros((len(texts), FILTERS))
        if len(windows):
            wide = data.astype(np.uint16)
            codes = wide[:-1] | wide[1:] << 8
            size = len(data) - WIDTH
            answers = pairs[0][codes[:size]]
            for k in range(1, WIDTH // 2):
                answers += pairs[k][codes[2 * k : 2 * k + size]]
            answers[(ends[:, None] + np.arange(WIDTH))[:-1]] = -np.inf  # no window starts between texts
            best = np.maximum.reduceat(answers, windows, axis=0)
            np.add.at(total, owners, np.tanh(best + self.bias))
            total /= np.maximum(np.bincount(owners, minlength=len(total)), 1)[:, None]
        return 1 / (1 + np.exp(-(total @ self.weights + self.offset)))


def spaced_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes with zeros after each, so that no window meets two texts,
    and where each text begins and ends."""
    zeros = pa.scalar("\0" * WIDTH)
    data, offsets = joined_bytes(pc.binary_join_element_wise(pc.fill_null(texts, ""), zeros, ""))
    return data, offsets[:-1], offsets[1:] - WIDTH


def chunks(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each chunk of windows starts, and the text that it belongs to. The
    last windows of a chunk reach into the next one."""
    counts = -(-(ends - begins) // CHUNK)
    owners = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)
    return begins[owners] + within * CHUNK, owners


def fit(texts: list[str], labels: list[int], epochs: int = EPOCHS, seed: int = 0) -> Network:
    """Fits the network by stochastic gradient descent (Adam) on the log loss.
    Without both labels at hand, the score is the sample's share of good texts."""
    rng = np.random.default_rng(seed)
    net = [rng.normal(0, 0.1, (WIDTH, 256, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.5, FILTERS), np.zeros(1)]
    share = (sum(labels) + 1) / (len(labels) + 2)
    net[3][0] = np.log(share / (1 - share))
    if len(set(labels)) < 2:
        net[2][:] = 0
        return Network(net[0].astype(np.float32), net[1], net[2], float(net[3][0]))
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in net]
    target, step = np.asarray(labels, float), 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), 32):
            rows = order[at : at + 32]
            data, begins, ends = spaced_bytes(pa.array([texts[i] for i in rows], pa.string()))
            starts, owners = chunks(begins, ends)
            ends = np.minimum(starts + CHUNK, ends[owners])
            padded = np.concatenate([data, np.zeros(CHUNK + WIDTH, np.uint8)])
            answers = sum(net[0][j][padded[j : len(data) + CHUNK + j]] for j in range(WIDTH))
            places = starts[:, None] + np.arange(CHUNK)
            boxed = np.where((places < ends[:, None])[:, :, None], answers[places], -np.inf)
            strongest = boxed.argmax(1)
            pooled = np.tanh(np.take_along_axis(boxed, strongest[:, None], 1)[:, 0] + net[1])
            counts = np.maximum(np.bincount(owners, minlength=len(rows)), 1)
            features = np.zeros((len(rows), FILTERS))
            np.add.at(features, owners, pooled)
            features /= counts[:, None]
            error = (1 / (1 + np.exp(-(features @ net[2] + net[3]))) - target[rows]) / len(rows)
            inner = (error / counts)[owners][:, None] * net[2] * (1 - pooled**2)
            slopes = [np.zeros_like(net[0]), inner.sum(0), features.T @ error, error.sum(keepdims=True)]
            for j in range(WIDTH):
                np.add.at(slopes[0][j], (padded[starts[:, None] + strongest + j], np.arange(FILTERS)), inner)
            step += 1
            for p, slope, (m, v) in zip(net, slopes, moments):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Network(net[0].astype(np.float32), net[1], net[2], float(net[3][0]))


def held_out(doc_id="doc_id"):
    """A third of all ids, by checksum, whose labels are never learned from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(3)) == 1


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, sample_bytes: int = SAMPLE_BYTES) -> Network:
    """Fits a network on at most ``sample_rows`` labelled documents of at most
    ``sample_bytes`` bytes, drawn by a hash of their ids from those not held out.
    Rows without an id or a quality label of 0 or 1 are left out; of repeated
    labels, the smallest counts."""
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    usable = usable.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    texts = docs.where(F.octet_length(F.coalesce("text", F.lit(""))) <= sample_bytes).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ids = texts.select("doc_id").join(usable, "doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).collect()
    chosen = {r.doc_id: r.quality for r in ids}
    rows = texts.where(F.col("doc_id").isin(list(chosen))).groupBy("doc_id").agg(F.min("text").alias("text")).orderBy("doc_id").collect() if chosen else []
    return fit([r.text for r in rows], [chosen[r.doc_id] for r in rows])


def score(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better text) of every row of
    ``docs``, from the whole text alone. Null and empty texts get the network's
    answer to an empty text. Other columns are not read."""

    def run(batches):
        pairs = network.pairs()
        for part in pieces(batches, limit=SCORE_BYTES):
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(network.score(part["text"], pairs))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, network: Network, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more, with all
    their columns."""

    def run(batches):
        pairs = network.pairs()
        for part in pieces(batches, limit=SCORE_BYTES):
            yield part.filter(pa.array(network.score(part["text"], pairs) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document with a network learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score(docs, train(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
