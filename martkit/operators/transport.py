"""Plans that move goods from places with too many to places with too few over the least total distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from martkit.operators.spatial import EARTH_RADIUS

#: Metres by which a route must shorten a plan to be taken up.
LEAST_GAIN = 1e-6


def distances(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """Great-circle metres from each of the first places to each of the second, from degrees."""
    lat1, lon1, lat2, lon2 = (np.radians(x) for x in (lat1[:, None], lon1[:, None], lat2, lon2))
    h = np.sin((lat1 - lat2) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon1 - lon2) / 2) ** 2
    return 2 * EARTH_RADIUS * np.arcsin(np.sqrt(np.minimum(h, 1.0)))


def cheapest_plan(supply: list[int], demand: list[int], costs: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(giver, taker, amount)`` of a plan with the least sum of amounts times ``costs``; both lists have one positive sum.

    The routes in use always form a tree over givers and takers. Prices that make each of these routes break even show
    which other route gains most; it is taken up, and the one that it empties first leaves the tree. Amounts are scaled up, and
    each giver's is raised by one, so that no two run out together and every exchange shortens the plan.
    """
    givers, n = len(supply), len(supply) + len(demand)
    scale = 2 * givers + 2
    left = [a * scale + 1 for a in supply] + [b * scale for b in demand]
    left[-1] += givers

    # A first tree: the shortest routes that are still open, each filled until one of its ends runs out.
    routes, closed = [[] for _ in range(n)], [False] * n
    for cell in np.argsort(costs, axis=None, kind="stable").tolist():
        i, j = cell // len(demand), givers + cell % len(demand)
        if not closed[i] and not closed[j]:
            amount = min(left[i], left[j])
            left[i] -= amount
            left[j] -= amount
            closed[i], closed[j] = left[i] == 0, left[j] == 0
            routes[i].append((j, amount))
            routes[j].append((i, amount))

    up, flow, depth, below, price = [-1] * n, [0] * n, [0] * n, [set() for _ in range(n)], np.zeros(n)
    waiting = [0]
    while waiting:
        x = waiting.pop()
        for y, amount in routes[x]:
            if y != up[x]:
                up[y], flow[y], depth[y] = x, amount, depth[x] + 1
                below[x].add(y)
                price[y] = costs[min(x, y), max(x, y) - givers] - price[x]
                waiting.append(y)

    while True:
        gains = costs - price[:givers, None] - price[givers:]
        i, j = divmod(int(gains.argmin()), len(demand))
        gain, j = gains[i, j], j + givers
        if gain > -LEAST_GAIN:
            break
        # Both ends climb to where they meet; every other route on the way gives up what the new one takes.
        ends, ways = [i, j], ([], [])
        while ends[0] != ends[1]:
            side = int(depth[ends[1]] > depth[ends[0]])
            ways[side].append(ends[side])
            ends[side] = up[ends[side]]
        falling = [x for way in ways for x in way[::2]]
        cut = min(falling, key=flow.__getitem__)
        amount = flow[cut]
        for way in ways:
            for k, x in enumerate(way):
                flow[x] += amount if k % 2 else -amount
        # The part below the emptied route is hung up anew at the new one.
        x, above = (i, j) if cut in ways[0] else (j, i)
        moved, carried = x, amount
        while True:
            old, old_flow = up[x], flow[x]
            below[old].remove(x)
            up[x], flow[x] = above, carried
            below[above].add(x)
            if x == cut:
                break
            above, x, carried = x, old, old_flow
        part = [moved]
        for x in part:
            depth[x] = depth[up[x]] + 1
            part.extend(below[x])
        part = np.array(part)
        price[part] += np.where((part < givers) == (moved < givers), gain, -gain)

    for x in range(1, n):
        amount = (flow[x] + scale // 2) // scale
        if amount:
            yield min(x, up[x]), max(x, up[x]) - givers, amount


def plan_moves(surpluses: DataFrame, group: str) -> DataFrame:
    """``group, from_id, to_id, amount, distance_m``: moves that even out each group's surpluses over the least total distance.

    ``surpluses`` has one row for each ``group`` and ``id``, with ``surplus`` (negative where something is missing, and 0 in
    sum for a group), ``latitude`` and ``longitude``. A task holds one group's places, and the distances between them.
    """
    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        givers, takers = rows[rows.surplus > 0], rows[rows.surplus < 0]
        away = distances(*(x[c].to_numpy() for x in (givers, takers) for c in ("latitude", "longitude")))
        moves = np.array(list(cheapest_plan(givers.surplus.tolist(), (-takers.surplus).tolist(), away)), np.int64)
        i, j, amount = moves.T
        return pd.DataFrame({group: rows[group].iloc[0], "from_id": givers.id.to_numpy()[i], "to_id": takers.id.to_numpy()[j],
                             "amount": amount, "distance_m": away[i, j]})

    kind = surpluses.schema[group].dataType.simpleString()
    # Groups are small but take long to plan, so they keep to all partitions however few bytes each has.
    tasks = int(surpluses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return surpluses.where("surplus != 0").repartition(tasks, group).groupBy(group).applyInPandas(
        plan, f"`{group}` {kind}, from_id long, to_id long, amount long, distance_m double")
