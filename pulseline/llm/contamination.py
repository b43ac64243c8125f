"""Finds passages of benchmark items in documents, also with small edits.

An item may differ from its copy by a share of its characters (the error
budget). Of one piece more than it has errors, at least one stands unchanged in
every such copy. All pieces are searched for at once; where one is
found, Myers' bit-parallel edit distance decides on the item as a whole. Both
sides are compared as lower-case words with single spaces."""

import re
from collections.abc import Iterator
from functools import reduce
from os.path import commonprefix

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseline.llm.batches import pieces
from pulseline.sources import read_table

ERROR_SHARE = 0.05
MIN_WORDS = 5
BLOCK_CHARS = 8_000_000
COMMON, SHORTEST = 16, 12

GAPS = re.compile(r"[\W_]+")

# Scripts without spaces between words. A Chinese or Japanese character counts as
# a word, as do four of Thai, Lao, Burmese and Khmer.
WORD_SIGNS = "\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
LETTERS = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
UNSPACED = re.compile(f"[{WORD_SIGNS}{LETTERS}]")


def words_only(text: str | None) -> str:
    return GAPS.sub(" ", (text or "").lower()).strip()


class Item:
    """One benchmark text, ready for approximate search."""

    def __init__(self, text: str, budget: int):
        self.size, self.budget = len(text), budget
        self.forward, self.backward = self.masks(text), self.masks(text[::-1])

    @staticmethod
    def masks(text: str) -> dict[str, int]:
        masks: dict[str, int] = {}
        for i, c in enumerate(text):
            masks[c] = masks.get(c, 0) | 1 << i
        return masks

    def ends(self, masks: dict[str, int], text: str, anchored: bool) -> tuple[int, int]:
        """The least edit distance of the item to a piece of ``text``, and where
        that piece ends first. Anchored: the piece starts where the text does."""
        full, top = (1 << self.size) - 1, 1 << self.size - 1
        up, down, distance = full, 0, self.size
        best = (distance, 0)
        for i, c in enumerate(text, 1):
            equal = masks.get(c, 0)
            diagonal = (((equal & up) + up) ^ up) | equal | down
            rise = down | (full & ~(diagonal | up))
            fall = up & diagonal
            distance += bool(rise & top) - bool(fall & top)
            rise = (rise << 1 | anchored) & full
            fall = fall << 1 & full
            up = fall | (full & ~(diagonal | rise))
            down = rise & diagonal
            if distance < best[0]:
                best = (distance, i)
        return best

    def find(self, text: str, around: int) -> tuple[int, int, int] | None:
        """(start, end, distance) of the item where it would start near
        ``around``, or None beyond the budget."""
        low = max(0, around - self.budget)
        part = text[low : around + self.size + 2 * self.budget]
        distance, end = self.ends(self.forward, part, False)
        if distance > self.budget:
            return None
        _, length = self.ends(self.backward, part[:end][::-1], True)
        return low + end - length, low + end, distance


def shared_openings(texts: list[str]) -> list[int]:
    """For each text, the length of its longest opening that more than ``COMMON``
    others have too. In sorted order, texts with one opening are neighbours."""
    order, found = sorted(range(len(texts)), key=texts.__getitem__), [0] * len(texts)
    for i, far in enumerate(order[COMMON:]):
        same = len(commonprefix([texts[order[i]], texts[far]]))
        for k in order[i : i + COMMON + 1] if same else ():
            found[k] = max(found[k], same)
    return found


def searcher(items: list[tuple], error_share: float):
    """An automaton over the pieces of all items, and the items themselves.

    Pieces leave out openings and endings that many items share, as far as the rest
    is long enough for pieces of ``SHORTEST`` characters. Otherwise a text with a
    common question opening would be compared with every such item."""
    automaton, ready, places = ahocorasick.Automaton(), [], {}
    openings = shared_openings([text for _, text in items])
    endings = shared_openings([text[::-1] for _, text in items])
    for (item_id, text), opening, ending in zip(items, openings, endings):
        budget = int(len(text) * error_share)
        least = min(len(text), (budget + 1) * SHORTEST)
        first = max(0, min(opening, len(text) - least))
        last = max(first + least, len(text) - ending)
        cuts = [first + (last - first) * k // (budget + 1) for k in range(budget + 2)]
        for start, end in zip(cuts, cuts[1:]):
            places.setdefault(text[start:end], []).append((len(ready), end))
        ready.append((item_id, Item(text, budget)))
    for piece, at in places.items():
        automaton.add_word(piece, at)
    automaton.make_automaton()
    return automaton, ready


def leaks(text: str, automaton, ready) -> list[tuple]:
    """(item_id, first word, words, distance) of each place of an item in
    normalised ``text``; places of one item don't overlap."""
    found, checked = [], {}
    for last, at in automaton.iter(text):
        for k, piece_end in at:
            start = last + 1 - piece_end
            item = ready[k][1]
            done = checked.get(k, -1)
            if start + item.budget < done or start < 0 and -start > item.budget:
                continue
            place = item.find(text, max(0, start))
            if place and not whole_words(text, *place[:2], item.budget):
                place = None
            checked[k] = place[1] if place else done
            if place:
                first = text.count(" ", 0, place[0] + 1)
                found.append((ready[k][0], first, text.count(" ", place[0] + 1, place[1] - 1) + 1, place[2]))
    return found


def whole_words(text: str, start: int, end: int, budget: int) -> bool:
    """Without an error budget, a place must begin and end with its words. In
    scripts without spaces, a word can end anywhere."""
    edge = lambda i: i in (0, len(text)) or " " in text[i - 1 : i + 1] or bool(UNSPACED.search(text, i - 1, i + 1))
    return budget > 0 or edge(start) and edge(end)


def item_blocks(benchmark: DataFrame, min_words: int, block_chars: int) -> Iterator[list[tuple]]:
    """The items as (id, normalised text), in blocks of about ``block_chars``.

    Items of fewer than ``min_words`` words are everyday phrases and take no
    part; nor do null or empty texts. Items with equal words are one item, named
    by its smallest id."""
    normal = F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+", " "))
    apart = F.trim(F.regexp_replace("words", f"([{WORD_SIGNS}]|[{LETTERS}]{{1,4}})", " $1 "))
    items = benchmark.select("item_id", "text", normal.alias("words")).where((F.col("words") != "") & (F.size(F.split(apart, " +")) >= min_words))
    items = items.groupBy("words").agg(F.min("item_id").alias("item_id"), F.min("text").alias("text"))
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).select("item_id", "text").toLocalIterator()
        yield [(r.item_id, words) for r in rows if (words := words_only(r.text))]


def find_contamination(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE, min_words: int = MIN_WORDS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row for each place in ``docs`` that holds an item of ``benchmark``
    within ``error_share`` of its characters: ``doc_id``, ``item_id``,
    ``first_word`` and ``n_words`` of the place, ``distance`` in characters.

    ``item_blocks`` says which items take part. Each block goes to the tasks
    with a pass over the documents of its own, so a benchmark of any size is
    searched whole in bounded memory. Null and empty texts hold nothing."""
    names = ["doc_id", "item_id", "first_word", "n_words", "distance"]

    def search_for(items):
        def run(batches):
            automaton, ready = searcher(items, error_share)
            for part in pieces(batches):
                rows = []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    if ready and text:
                        rows += [(doc_id, *leak) for leak in leaks(words_only(text), automaton, ready)]
                if rows:
                    kinds = (part["doc_id"].type, None, pa.int64(), pa.int64(), pa.int32())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

        return run

    kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {kind}, item_id {item_kind}, first_word long, n_words long, distance int"
    texts = docs.select("doc_id", "text")
    return reduce(DataFrame.unionByName, [texts.mapInArrow(search_for(x), schema) for x in item_blocks(benchmark, min_words, block_chars)])


def without_leaks(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE, min_words: int = MIN_WORDS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of ``docs`` that hold no item of ``benchmark``, with all their
    columns; places are found as in ``find_contamination``."""

    def clean_of(items):
        def run(batches):
            automaton, ready = searcher(items, error_share)
            for part in pieces(batches):
                held = [bool(ready and t and leaks(words_only(t), automaton, ready)) for t in part["text"].to_pylist()]
                yield part.filter(pa.array([not h for h in held], pa.bool_()))

        return run

    return reduce(lambda d, x: d.mapInArrow(clean_of(x), d.schema), item_blocks(benchmark, min_words, block_chars), docs)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place of a benchmark item in the documents. Short items take part too;
    those too short for an error budget count as exact whole words."""
    return find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), min_words=1)
