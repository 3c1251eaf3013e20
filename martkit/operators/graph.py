"""Iterative graph algorithms over edge tables, as DataFrame joins and aggregates.

Each round is a join of the edge table with the current node values and an
aggregate by target node. Rounds are chained lazily in small groups and then
cut with a reliable ``checkpoint`` (written to ``spark.checkpoint.dir``), so
plans stay short and a lost executor costs at most one group of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.session import reliable_checkpoint


def _cut(df: DataFrame) -> DataFrame:
    return reliable_checkpoint(df)


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_rounds: int = 400, rounds_per_cut: int = 10) -> DataFrame:
    """Weighted PageRank by power iteration.

    Raises RuntimeError if scores have not settled after ``max_rounds``.
    ``nodes`` has ``node``; ``edges`` has ``src``, ``dst`` and ``weight`` (no
    self loops). Each round a node passes ``damping`` of its score to its
    out-neighbours in proportion to weight, nodes without out-edges spread
    theirs evenly, and every node receives ``(1 - damping) / N``.

    The link table holds, besides the weighted edges, a zero-share self link
    per node (so every node reappears after the aggregate) and a link with no
    target for each node without out-edges (its whole score is the dangling
    mass). A round is then one join of links with scores, one aggregate by
    target and a window total over the node-sized result; scores are read once
    per round, so chained rounds keep a linear plan, cut by a checkpoint every
    ``rounds_per_cut`` rounds. Stops when the summed absolute change over one
    group of rounds falls below ``tol``. Returns ``(node, score)``.
    """
    nodes = _cut(nodes.select("node").distinct())
    n = nodes.count()
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("w_out"))
    weighted = edges.join(out_w, "src").select(
        "src", "dst", (F.col("weight") / F.col("w_out")).alias("share"))
    selves = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("share"))
    dangling = nodes.join(out_w.select(F.col("src").alias("node")), "node", "left_anti").select(
        F.col("node").alias("src"), F.lit(None).cast(edges.schema["dst"].dataType).alias("dst"),
        F.lit(1.0).alias("share"))
    links = _cut(weighted.unionByName(selves).unionByName(dangling))
    ranks, change = _cut(nodes.withColumn("score", F.lit(1.0 / n))), None
    everything = Window.partitionBy()
    done = 0
    while done < max_rounds:
        previous = ranks
        for _ in range(rounds_per_cut):
            sent = (links.join(ranks.withColumnRenamed("node", "src"), "src")
                    .groupBy("dst").agg(F.sum(F.col("share") * F.col("score")).alias("inflow")))
            lost = F.coalesce(F.sum(F.when(F.col("dst").isNull(), F.col("inflow"))).over(everything),
                              F.lit(0.0))
            ranks = sent.withColumn("lost", lost).where(F.col("dst").isNotNull()).select(
                F.col("dst").alias("node"),
                (F.lit((1 - damping) / n) + damping * (F.col("inflow") + F.col("lost") / n)).alias("score"))
        ranks = _cut(ranks)
        done += rounds_per_cut
        change = (ranks.join(previous.withColumnRenamed("score", "old"), "node")
                  .agg(F.sum(F.abs(F.col("score") - F.col("old")))).collect()[0][0])
        if change is None or change < tol:
            return ranks
    raise RuntimeError(f"scores still changed by {change} after {done} rounds")


def _directed(edges: DataFrame) -> DataFrame:
    return edges.select(F.inline(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))))


def _star_round(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one, then its smaller neighbours and itself to the smallest of those."""
    ways = _directed(edges)
    least = ways.groupBy("src").agg(F.least("src", F.min("dst")).alias("to"))
    larger = ways.where("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("to").alias("dst")).distinct()
    least = larger.groupBy("src").agg(F.min("dst").alias("to"))
    smaller = larger.join(least, "src").select(F.inline(F.array(
        F.struct(F.col("dst").alias("src"), F.col("to").alias("dst")), F.struct("src", F.col("to").alias("dst")))))
    return smaller.where("src != dst").distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's connected component: ``(node, component)``.

    ``edges`` has ``src`` and ``dst`` and is read as undirected. Each round contracts the graph: nodes
    hand their neighbours over to the smallest one that they know, until every component is a
    star around its smallest node. Distances shrink by a factor each round, so a chain of a
    thousand nodes takes about ten rounds. Edges never grow in number.
    """
    links = _cut(edges.where("src != dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    content, before = [F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst")), F.sum(F.hash("src", "dst").cast("long"))], None
    while (now := links.agg(*content).collect()[0])[0] and now != before:
        links, before = _cut(_star_round(links)), now
    return nodes.select("node").distinct().join(links.select(F.col("src").alias("node"), "dst"), "node", "left").select(
        "node", F.coalesce("dst", "node").alias("component"))
