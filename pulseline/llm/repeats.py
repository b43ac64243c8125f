"""Removes byte passages that stood earlier in the corpus, across documents.

A string of ``length`` bytes is repeated if it also starts earlier. Equality is
decided by ranks of strings at growing lengths, as prefix doubling does, but only
at positions that can still be repeated:

1. Each window of ``length`` bytes picks one short string inside it, that with the
   smallest hash. Equal windows pick the same one. Neighbouring windows that pick
   one string form a run, and the string is the run's core.
2. Spark groups the cores. Where a core is unique, so are the windows around it.
   Where two runs are equal as a whole, all windows of the later one are repeated.
3. Runs that share a core but differ are edges of copied passages. They are cut into
   shorter runs, which have longer cores, and go through step 2 again; at last every
   window that is still open is ranked by itself."""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseline.llm.batches import joined_bytes, pieces
from pulseline.llm.rolling import Substrings
from pulseline.llm.tables import written
from pulseline.sources import read_table

SHORT = 32
CELL = 8
BYTES_AT_ONCE = 1 << 18
RUN = "doc_id long, at long, more long, picked long, core long, whole long"


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each ``width`` neighbours stands, by the upper halves of
    the numbers; the first of equals."""
    low = np.uint64(0xFFFFFFFF)
    values, reach = values & ~low | np.arange(len(values), dtype=np.uint64), 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return (values & low).view(np.int64)


def runs(part: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """For each run of windows that pick one string: its document, first window,
    further windows, the picked string's place, and hashes of that string and of all
    that the run covers."""
    data, offsets = joined_bytes(part["text"])
    text = at = more = picked = core = whole = np.zeros(0, np.int64)
    if len(data) >= length:
        ranks = Substrings(data)
        picks = smallest(ranks.each(SHORT), length - SHORT + 1)
        owner = np.repeat(np.arange(len(part)), np.diff(offsets))[: len(picks)]
        windows = np.flatnonzero(offsets[1:][owner] - np.arange(len(picks)) >= length)
        new = np.flatnonzero(np.diff(picks[windows], prepend=-1))
        first, last = windows[new], windows[np.append(new[1:], len(windows))[: len(new)] - 1]
        text, picked = owner[first], picks[first]
        core, whole = ranks.hashes(picked, picked + SHORT), ranks.hashes(first, last + length)
        at, more, picked = first - offsets[text], last - first, picked - offsets[text]
    return table(part["doc_id"].take(pa.array(text)), at, more, picked, core, whole)


def shorter_runs(part: pa.RecordBatch, length: int, cell: int) -> pa.RecordBatch:
    """Cuts the runs in ``open`` at every ``cell``-th window from the picked string on.
    The core is what all windows of an uncut cell share."""
    data, offsets = joined_bytes(part["text"])
    ranks = Substrings(data)
    owner = pc.list_parent_indices(part["open"]).to_numpy()
    at, more, picked = (c.to_numpy() for c in pc.list_flatten(part["open"]).flatten())
    each = np.repeat(np.arange(len(at)), more + 1)
    windows = at[each] + np.arange(len(each)) - (np.cumsum(more + 1) - more - 1)[each]
    cells = (picked[each] - windows) // cell
    new = np.flatnonzero((np.diff(each, prepend=-1) != 0) | (np.diff(cells, prepend=-1) != 0))
    first, last, run = windows[new], windows[np.append(new[1:], len(windows)) - 1], each[new]
    base, right = offsets[owner[run]], picked[run] - cells[new] * cell
    core = ranks.hashes(base + right, base + right - cell + 1 + length)
    return table(part["doc_id"].take(pa.array(owner[run])), first, last - first, picked[run], core, ranks.hashes(base + first, base + last + length))


def table(doc_id: pa.Array, *columns: np.ndarray) -> pa.RecordBatch:
    names = [c.split()[0] for c in RUN.split(", ")]
    return pa.RecordBatch.from_arrays([doc_id, *(pa.array(c.view(np.int64)) for c in columns)], names)


def sharing_a_core(found: DataFrame) -> DataFrame:
    """The runs whose core stands elsewhere too; ``mixed`` if around it they differ."""
    again = found.groupBy("core").agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high")).where("n > 1")
    again = written(again.select("core", (F.col("low") != F.col("high")).alias("mixed")), "cores")
    return written(found.join(again, "core").drop("core"), "runs")


def with_later(found: DataFrame) -> DataFrame:
    """Adds ``later``: whether an equal run starts at an earlier place."""
    first = found.groupBy("whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "at")).alias("first")).where("n > 1")
    first = written(first.drop("n"), "first-places")
    later = F.coalesce(F.struct("doc_id", "at") > F.col("first"), F.lit(False))
    return written(found.join(first, "whole", "left").withColumn("later", later).drop("whole", "first"), "ranked")


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_bytes`` of its UTF-8 text,
    ``n_removed``, ``n_spans`` (unbroken removed runs), ``kept_sha256`` (digest of
    the bytes left) and ``kept``, those bytes.

    A byte goes if a string of ``length`` bytes covers it that also starts earlier:
    in a document with a smaller ``doc_id``, or before it in the same one. Strings
    never cross documents. ``length`` must be over 40. A null text is empty. Ids
    must be unique but for rows repeated whole, which are treated alike; a row
    without an id stays whole. Other columns are not read."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (runs(part, length) for part in pieces(batches, limit=BYTES_AT_ONCE))

    def cut_again(ranked: DataFrame, cell: int) -> DataFrame:
        still_open = ranked.where("mixed and not later").groupBy("doc_id").agg(F.collect_set(F.struct("at", "more", "picked")).alias("open"))
        return docs.join(still_open, "doc_id").mapInArrow(
            lambda batches: (shorter_runs(part, length, cell) for part in pieces(batches, limit=BYTES_AT_ONCE)), RUN
        )

    ranked = with_later(sharing_a_core(docs.where("doc_id is not null and text is not null").mapInArrow(pick, RUN)))
    edges = with_later(sharing_a_core(written(cut_again(ranked, CELL), "shorter-runs")))
    windows = with_later(written(cut_again(edges, 1).drop("core"), "windows"))
    repeated = [r.where("later").select("doc_id", "at", "more") for r in (ranked, edges, windows)]
    repeated = repeated[0].union(repeated[1]).union(repeated[2])
    repeated = repeated.groupBy("doc_id").agg(F.collect_list(F.struct("at", "more")).alias("repeated"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (without(part, length) for part in pieces(batches, limit=BYTES_AT_ONCE))

    kinds = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return docs.join(repeated, "doc_id", "left").mapInArrow(cut, kinds)


def without(part: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """The texts without the windows that ``repeated`` names."""
    data, offsets = joined_bytes(part["text"])
    owner = pc.list_parent_indices(part["repeated"]).to_numpy()
    at, more = (c.to_numpy() for c in pc.list_flatten(part["repeated"]).flatten())
    start = offsets[owner] + at
    change = np.bincount(start, minlength=len(data) + 1) - np.bincount(start + more + length, minlength=len(data) + 1)
    gone = np.cumsum(change[:-1]) > 0
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    begins[inner] = gone[inner]  # a run ends with its document
    removed, spans = (np.diff(np.append(0, np.cumsum(x))[offsets]) for x in (gone, begins))
    kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])]
    columns = [np.diff(offsets), removed, spans, [hashlib.sha256(k).hexdigest() for k in kept]]
    columns = [*map(pa.array, columns[:3]), pa.array(columns[3], pa.string()), pa.array(kept, pa.binary())]
    return pa.RecordBatch.from_arrays([part["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats a hundred bytes seen earlier."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).drop("kept")
