"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Every pair at or above the threshold is found, none is guessed:

1. Documents with equal sets of n-grams form a class; only classes are compared.
2. Two sets that are similar enough share a gram among each one's first few in
   one fixed order, rare grams before common ones. Classes with such a gram and
   a size in the same band, or in neighbouring ones, meet in a tile.
3. A hashed bitmap stands for each set. Each bit that differs takes a gram that
   is not shared, so their count bounds the overlap from above; most pairs end
   here.
4. What is left is decided by intersecting the sorted sets.

A tile never gives all its pairs. Its classes are first compared with the one
that has the fewest rare grams; afterwards only classes that are still unconnected meet, so a
group of thousands of copies costs about one comparison for each copy."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseline.llm.batches import pieces
from pulseline.llm.rolling import shingle_sets
from pulseline.llm.tables import Workspace, written
from pulseline.operators.graph import connected_components
from pulseline.sources import read_table

SHINGLE_BYTES = 1 << 19
COUNTED_AT_ONCE = 2_000_000
COMMON_GRAMS = 200_000


def common_grams(docs: DataFrame, width: int) -> np.ndarray:
    """Hashes of the grams that most documents share, at most ``COMMON_GRAMS``.

    Each task counts the grams of the texts that it holds at a time and passes on
    those that repeat. The list only decides which grams are looked at last, so
    results don't depend on it."""

    def run(batches):
        held, size = [], 0
        for part in pieces(batches, limit=SHINGLE_BYTES):
            held += shingle_sets(part["text"], width)
            size = sum(map(len, held))
            if size >= COUNTED_AT_ONCE:
                yield counted(held)
                held = []
        if held:
            yield counted(held)

    def counted(sets):
        grams, counts = np.unique(np.concatenate(sets), return_counts=True)
        often = counts >= 3
        return pa.RecordBatch.from_arrays([pa.array(grams[often]), pa.array(counts[often])], ["gram", "count"])

    totals = docs.select("text").mapInArrow(run, "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count"))
    rows = totals.orderBy(F.desc("count"), "gram").limit(COMMON_GRAMS).select("gram").toPandas()
    return np.sort(rows["gram"].to_numpy(np.int64))


def parities(grams: np.ndarray) -> bytes:
    """A bitmap of hashed places; a bit says whether an odd number of the set's
    grams falls there. It has half a bit to one bit for each gram, a power of
    two, so that a bitmap folds onto a shorter one."""
    bits = max(64, 1 << max(len(grams).bit_length() - 1, 0))
    odd = np.bincount(grams & (bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row: ``doc_id``, set size ``n``, a 128-bit ``name`` of the set, its
    first grams in hash order, common ones last (``heads``), and its ``bitmap``."""
    common = common_grams(docs, width)

    def first(grams):
        count = len(grams) - -(-percent * len(grams) // 100) + 1
        if len(common) and len(grams):
            last = common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] == grams
            grams = np.concatenate([grams[~last][:count], grams[last][:count]])
        return grams[:count]

    def run(batches):
        for part in pieces(batches, limit=SHINGLE_BYTES):
            sets = shingle_sets(part["text"], width)
            names = [np.array([g.sum(), np.bitwise_xor.reduce(g * (g >> 7 | 1))], np.int64).tobytes() for g in sets]
            arrays = [part["doc_id"], pa.array([len(g) for g in sets], pa.int64()), pa.array(names, pa.binary()), pa.array(map(first, sets), pa.list_(pa.int64())), pa.array(map(parities, sets), pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n", "name", "heads", "bitmap"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, name binary, heads array<long>, bitmap binary")


def plausible(pairs: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` whose bitmaps leave room for the threshold. With d
    differing bits, the sets differ in d grams or more."""

    def run(batches):
        for batch in pieces(batches, "bits_a"):
            keep = []
            for a, b, n, m in zip(*(batch[c].to_pylist() for c in ("bits_a", "bits_b", "n_a", "n_b"))):
                x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
                y = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)
                apart = int(np.bitwise_count(x ^ y).sum())
                keep.append((n + m - apart) * 100 >= percent * (n + m + apart))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda x: bitmaps.select(F.col("doc_id").alias(x), F.col("bitmap").alias(f"bits_{x}"), F.col("n").alias(f"n_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a long, b long")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sorted sets meet the threshold exactly."""

    def run(batches):
        for batch in pieces(batches, "set_a"):
            keep = []
            for a, b in zip(batch["set_a"], batch["set_b"]):
                a, b = np.frombuffer(a.as_buffer(), np.int64), np.frombuffer(b.as_buffer(), np.int64)
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(common * 100 >= percent * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda x: sets.select(F.col("doc_id").alias(x), F.col("grams").alias(f"set_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a long, b long")


def gram_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and the sorted set (``grams``, packed) of the chosen documents."""

    def run(batches):
        for part in pieces(batches, limit=SHINGLE_BYTES):
            packed = [g.tobytes() for g in shingle_sets(part["text"], width)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(packed, pa.binary())], ["doc_id", "grams"])

    return docs.join(ids, "doc_id", "left_semi").mapInArrow(run, "doc_id long, grams binary")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_shingles`` (size of its
    set of ``width``-word shingles) and ``component_id``, the smallest ``doc_id``
    that it reaches over pairs with a Jaccard similarity of ``percent`` or more.

    A text of fewer words is one shingle; a null or empty one, or one of white
    space, has none and is linked with nothing. Rows that repeat a ``doc_id`` are
    one document, linked by any of its texts. A null ``doc_id`` is linked with
    nothing and has no component. Other columns are not read."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with Workspace(docs.sparkSession, "near-duplicates") as work:
        return written(grouped(docs, width, percent, work), "groups")


def grouped(docs: DataFrame, width: int, percent: int, work: Workspace) -> DataFrame:
    signed = work.written(signatures(docs, width, percent), "signatures")
    members = work.written(signed.select("doc_id", "n", "name"), "members")
    named = signed.where("n > 0 and doc_id is not null")
    classes = work.written(named.groupBy("name", "n").agg(F.min("doc_id").alias("class")), "classes")
    heads = named.join(classes.select(F.col("class").alias("doc_id"), "name", "n"), ["doc_id", "name", "n"], "left_semi")

    # A set and its partner differ in size by the threshold at most, which is
    # less than one band; so every class stands in its own band and the next.
    band = F.floor(F.log(F.col("n").cast("double")) / (math.log(100 / percent) + 1e-6)).cast("int")
    cells = heads.select("doc_id", "n", F.posexplode("heads").alias("at", "gram"), band.alias("band"))
    shared = cells.groupBy("gram").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("gram")
    shared = work.written(shared, "shared")  # apart from the join, so that their shuffles don't add up
    cells = cells.join(shared, "gram").select("doc_id", "n", "at", "gram", F.explode(F.array("band", F.col("band") + 1)).alias("band"))
    cells = work.written(cells, "tiles")
    bitmaps = work.written(heads.select("doc_id", "n", "bitmap"), "bitmaps")
    work.drop("signatures", "shared")

    # In the tile of the first gram that two sets share, neither's grams before it
    # are shared. Pairs that this rules out in every tile are below the threshold.
    fits = F.least(F.expr("n_a - at_a"), F.expr("n_b - at_b")) * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent
    side = lambda df, x: df.select(*tile, *[F.col(c).alias(f"{c}_{x}") for c in df.columns if c not in tile])
    tile = ["gram", "band"]

    # The class with the fewest rare grams is likely what the others were copied from.
    centre = cells.groupBy(*tile).agg(F.min(F.struct("at", "doc_id", "n")).alias("c")).select(*tile, "c.*")
    star = side(work.written(centre, "centres"), "a").join(side(cells, "b"), tile).where(fits & (F.col("doc_id_a") != F.col("doc_id_b")))
    star = star.select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct()
    close = work.written(plausible(star, bitmaps, percent), "star-pairs")

    def apart(links):
        """Pairs of one tile that the links leave in different components."""
        found = connected_components(links.toDF("src", "dst")).select(F.col("node").alias("doc_id"), "component")
        placed = cells.join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        mixed = placed.groupBy(*tile).agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        open_ = work.written(placed.join(work.written(mixed.select(*tile), "mixed"), tile), "open")
        rest = side(open_, "a").join(side(open_, "b"), tile).where((F.col("doc_id_a") < F.col("doc_id_b")) & (F.col("component_a") != F.col("component_b")) & fits)
        return rest.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()

    close = work.written(close.union(plausible(apart(close), bitmaps, percent)), "pairs")
    work.drop("mixed", "open")
    ids = close.select(F.col("a").alias("doc_id")).union(close.select("b")).distinct()
    sets = work.written(gram_sets(docs, ids, width), "sets")
    links = work.written(verified(close, sets, percent), "links")
    # Whatever may still be joined has a plausible partner, so its set is at hand.
    left = work.written(plausible(apart(links), bitmaps, percent).join(close, ["a", "b"], "left_anti"), "left")
    work.drop("mixed", "open", "tiles", "bitmaps")
    links = links.union(verified(left, sets, percent))

    found = connected_components(links.toDF("src", "dst")).select(F.col("node").alias("class"), "component")
    placed = classes.join(found, "class", "left").select("name", "n", F.coalesce("component", "class").alias("component_id"))
    return members.join(placed, ["name", "n"], "left").select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that are near duplicates of one with a
    smaller ``doc_id``, directly or over others. All columns stay. Rows with a
    null ``doc_id`` or without words stay; rows with one ``doc_id`` share a fate."""
    found = near_duplicates(docs, width, percent)
    return docs.join(found.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=4, percent=85)
