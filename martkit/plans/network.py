"""The dock network: docks as nodes, trip flows as edges.

The edge table is aggregated from the trips first (one row per dock pair), so
the iterative algorithms run over a table bounded by the number of dock pairs,
whatever the trip volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators import graph
from martkit.plans import rentals


def dock_nodes(clean: DataFrame) -> DataFrame:
    """Every dock id seen at either end of a trip."""
    return clean.select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("node")),
        F.struct(F.col("end_station_id").alias("node"))))).distinct()


def flow_edges(clean: DataFrame) -> DataFrame:
    """Directed dock pairs with trip counts, round trips left out."""
    return (clean.where(F.col("start_station_id") != F.col("end_station_id"))
            .groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("weight")))


def station_pagerank(clean: DataFrame, damping: float = 0.85) -> DataFrame:
    """Weighted PageRank of the docks with a rank (ties by id)."""
    scores = graph.pagerank(dock_nodes(clean), flow_edges(clean), damping)
    ranked = scores.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("score").desc(), F.col("node"))))
    return ranked.select(F.col("node").alias("station_id"), "score", "rank")


def station_components(clean: DataFrame) -> DataFrame:
    """Each dock's component (its smallest dock id) and the component's size."""
    labels = graph.connected_components(dock_nodes(clean), flow_edges(clean))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("station_id"), F.col("component").alias("component_id"), "component_size")


# Reference SQL (DuckDB): components by recursive reachability over undirected dock links.
STATION_COMPONENTS_SQL = f"""
WITH RECURSIVE t AS ({rentals.CLEAN_TRIPS_SQL}),
e AS (SELECT start_station_id AS a, end_station_id AS b FROM t WHERE start_station_id <> end_station_id
      UNION SELECT end_station_id, start_station_id FROM t WHERE start_station_id <> end_station_id),
nodes AS (SELECT start_station_id AS n FROM t UNION SELECT end_station_id FROM t),
reach(n, m) AS (SELECT n, n FROM nodes UNION SELECT reach.n, e.b FROM reach JOIN e ON reach.m = e.a),
comp AS (SELECT n, min(m) AS component_id FROM reach GROUP BY n)
SELECT n AS station_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
"""
