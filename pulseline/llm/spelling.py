"""Groups spelling variants: words one edit apart, the rare one led to the frequent one.

Pairs are found by asymmetric chunks. The shorter word of a pair gives its two
halves as disjoint chunks, the other one its grams, at most one place further
right. One edit leaves a half whole; the other half is cut in two again, and one
of those parts stays whole as well. Words meet where both parts agree, so that a
frequent ending alone brings nobody together. Every pair that meets is verified."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseline.llm.tables import written

LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(docs: DataFrame, shortest: int = 6) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters in ``text`` that has
    ``shortest`` letters or more, with A-Z in lower case. A null text has none."""
    runs = F.regexp_extract_all("text", F.lit(f"({LETTERS}{{{shortest},}})"), F.lit(1))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def frequent(found: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """``word`` and its number ``n`` of rows, for words of ``shortest`` letters or
    more that occur ``least`` times or more."""
    return found.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def kept_parts(word: Column, length: Column, shift: int) -> Column:
    """What stays of a word when a quarter of it is left out, once for each
    quarter. ``length`` is that of the shorter word, whose quarters they are;
    ``shift`` is how much longer this word is."""
    half = F.floor(length / 2).cast("int")
    cuts = [F.lit(0), F.floor(half / 2).cast("int"), half, F.floor((half + length) / 2).cast("int"), length]
    return F.array(*[
        F.struct(length.alias("length"), F.lit(i).alias("quarter"), F.substring(word, F.lit(1), cuts[i]).alias("left"), F.substring(word, cuts[i + 1] + 1 + shift, length).alias("right"))
        for i in range(4)
    ])


def near_pairs(counted: DataFrame) -> DataFrame:
    """Every pair of different words ``a``, ``b`` that one inserted, deleted or
    replaced character turns into each other, once, with their counts."""
    size = F.length("word")
    chunks = counted.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.explode(kept_parts(F.col("word"), size, 0)).alias("part"))
    grams = F.concat(kept_parts(F.col("word"), size, 0), kept_parts(F.col("word"), size - 1, 1))
    grams = counted.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.explode(grams).alias("part"))
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    met = chunks.join(grams, "part").where(once & (F.levenshtein("a", "b", 1) == 1))
    return met.select("a", "n_a", "b", "n_b").distinct()


def variants(counted: DataFrame, times: int = 5) -> DataFrame:
    """One row for each row of ``counted`` (distinct ``word``, ``n``): ``form``, the
    most frequent word one edit away, where it occurs at least ``times`` (two or
    more) as often (ties: the first in code-point order), its count ``form_n``,
    the number ``n_near`` of words one edit away, and ``root``, where following
    the forms ends."""
    counted = written(counted.select("word", "n"), "words")
    pairs = near_pairs(counted)
    both = pairs.union(pairs.select("b", "n_b", "a", "n_a")).toDF("word", "n", "near", "near_n")
    best = both.groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    leads = -F.col("best.n") >= times * F.col("n")
    best = written(best.select("word", "n_near", F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.n")).alias("form_n")), "near-words")

    # Each round doubles the way that a word has come towards its root.
    roots = best.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = written(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.select("word", "root")
    out = counted.join(best, "word", "left").join(roots.select("word", "root"), "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
