"""Graph algorithms over edge DataFrames, run as iterated joins and
aggregates. Each round's state is checkpointed to the session's checkpoint
folder, which cuts the lineage and lets a lost executor recompute one round
instead of the whole history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseline.session import ensure_checkpoint_dir


def _persist_round(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def pagerank(edges: DataFrame, damping=0.85, tolerance=1e-11, max_rounds=1000) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread evenly.

    ``edges`` has ``src, dst, weight``. The fixed point r = (1-d)/N + d (M r +
    D/N) equals s / sum(s), where s solves s = 1 + d M s; s needs no global
    dangling term per round, and on an acyclic graph it is exact after as many
    rounds as the longest path. Rounds stop when no value moves by more than
    ``tolerance`` (relative); ``max_rounds`` only guards against a
    non-converging input and raises rather than returning a partial answer."""
    e = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_weight"))
    trans = e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p"))
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    nodes = _persist_round(nodes)
    trans = _persist_round(trans)
    s = _persist_round(nodes.select("node", F.lit(1.0).alias("s")))
    for _ in range(max_rounds):
        contrib = (
            trans.join(s.withColumnRenamed("node", "src"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("p") * F.col("s")).alias("c"))
            .withColumnRenamed("dst", "node")
        )
        new = (
            nodes.join(contrib, "node", "left")
            .select("node", (F.lit(1.0) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("s"))
            .join(s.withColumnRenamed("s", "old"), "node")
            .select("node", "s", (F.abs(F.col("s") - F.col("old")) / F.col("s")).alias("moved"))
        )
        s = _persist_round(new)
        moved = s.agg(F.max("moved")).first()[0]
        if moved is None or moved <= tolerance:
            total = s.agg(F.sum("s"))
            return s.select("node", (F.col("s") / total.scalar()).alias("rank"))
    raise RuntimeError(f"PageRank did not converge within {max_rounds} rounds")


def connected_components(edges: DataFrame, max_rounds=1000) -> DataFrame:
    """Connected components of an undirected graph given as ``src, dst``.

    Returns ``node, component, size`` with the component named by its smallest
    node. Edges are re-hung by alternating large and small stars: a node's
    larger neighbours, then its smaller ones, are hung on the smallest node in
    sight, until each node hangs on its component's smallest and nothing moves.
    The smallest neighbour is a partial aggregate. It is checkpointed before the
    edges are joined with it, so that adaptive execution can split the join of a
    node that holds a large share of all edges."""
    pairs = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    alone = pairs.where(F.col("src") == F.col("dst")).select("src").distinct()
    links = pairs.where(F.col("src") != F.col("dst"))
    links = _persist_round(links.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct())
    before = None
    for _ in range(max_rounds):
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.union(links.select("b", "a"))
        least = _persist_round(both.groupBy("a").agg(F.min("b").alias("m")))
        large = links.join(least.withColumnRenamed("a", "b"), "b").select("a", F.least("b", "m").alias("b"))
        large = _persist_round(large.distinct())
        least = _persist_round(large.groupBy("a").agg(F.min("b").alias("m")))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        links = _persist_round(small.union(least).distinct())
    else:
        raise RuntimeError(f"Components did not settle within {max_rounds} rounds")
    hung = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    lone = alone.join(hung.union(roots), alone.src == F.col("node"), "left_anti").select("src", F.col("src").alias("component"))
    labels = hung.union(roots).union(lone)
    return labels.join(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "component").select("node", "component", "size")


def mention_graph(edges: DataFrame) -> DataFrame:
    """Directed, weighted author-to-handle edges from ``mention_edges`` rows;
    handles are named '@handle' so they never collide with author names that
    lack the '@'."""
    return edges.select(
        F.col("author_name").alias("src"),
        F.concat(F.lit("@"), F.col("handle")).alias("dst"),
        F.col("posts").cast("double").alias("weight"),
    )
