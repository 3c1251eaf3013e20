"""Nearest neighbours among places on the globe, by a grid that grows around those not yet settled."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.session import reliable_checkpoint

EARTH_RADIUS = 6_371_000.0


def great_circle(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in metres on a sphere, from degrees; the same in both directions."""
    a, b = F.radians(lat1), F.radians(lat2)
    h = F.pow(F.sin((a - b) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon1 - lon2) / 2), 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest_places(places: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest other places of each place: ``id, rank, neighbour_id, distance_m``.

    ``places`` has unique ``id``, ``latitude`` and ``longitude`` in degrees; rows without an id or a
    valid position take no part. Ties go to the smaller id.

    Places are points in space, put in cubes. All within a cube's edge of a place lie in its cube and the 26 around it, wherever
    on the globe that is. A place is settled once its ``k``-th neighbour is that near; the others try larger cubes.
    Of places at one position only the first ``k + 1`` are offered as neighbours.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    valid = places.where("id is not null and latitude between -90 and 90 and longitude between -180 and 180").select(
        "id", "latitude", "longitude", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    valid = reliable_checkpoint(valid)
    same = Window.partitionBy("latitude", "longitude").orderBy("id")
    offered = valid.withColumn("__n", F.row_number().over(same)).where(F.col("__n") <= k + 1).drop("__n")
    size = valid.agg(F.count("*"), *[F.max(c) - F.min(c) for c in "xyz"]).collect()[0]
    extent = max(size[1] or 0.0, size[2] or 0.0, size[3] or 0.0, 1e-9)
    edge, left, settled = extent / max(1.0, math.sqrt(size[0] / (k + 1))), valid, None
    while True:
        def cube(c: str, edge: float = edge) -> Column:
            return F.floor(F.col(c) / edge)

        around = [F.explode(F.sequence(cube(c) - 1, cube(c) + 1)).alias(f"c{c}") for c in "xyz"]
        queries = left
        for c, cells in zip("xyz", around):
            queries = queries.select("*", cells)
        others = offered.select(F.col("id").alias("neighbour_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                                *[cube(c).alias(f"c{c}") for c in "xyz"])
        found = queries.join(others, ["cx", "cy", "cz"]).where("id != neighbour_id").withColumn(
            "distance_m", great_circle(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")))
        best = Window.partitionBy("id").orderBy("distance_m", "neighbour_id")
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
            "id", "rank", "neighbour_id", "distance_m")
        if edge >= extent:  # all places lie in each other's reach
            return found if settled is None else settled.unionByName(found)
        reach = 2 * EARTH_RADIUS * math.asin(min(1.0, edge / 2)) * (1 - 1e-9)
        near = F.max(F.when(F.col("rank") == k, F.col("distance_m"))).over(Window.partitionBy("id"))
        found = reliable_checkpoint(found.withColumn("__last", near).where(F.col("__last") <= reach).drop("__last"))
        settled = found if settled is None else settled.unionByName(found)
        left = reliable_checkpoint(left.join(found.select("id").distinct(), "id", "left_anti"))
        if left.isEmpty():
            return settled
        edge *= 4
