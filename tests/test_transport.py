"""Nightly van work: every dock is evened out, over the least possible distance."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from martkit import jobs
from martkit.operators import transport


def _random_case(random, places, most):
    supply, demand = random.integers(1, most, places), random.integers(1, most, places + 2)
    short = demand.sum() - supply.sum()
    (supply if short > 0 else demand)[0] += abs(short)
    return supply.tolist(), demand.tolist(), random.integers(0, 9, (places, places + 2)).astype(float)


def _assert_evened_out(plan, supply, demand):
    for place, amounts in ((0, supply), (1, demand)):
        moved = Counter()
        for move in plan:
            moved[move[place]] += move[2]
        assert [moved[k] for k in range(len(amounts))] == amounts
    assert all(amount > 0 for *_, amount in plan)


def test_small_plans_equal_brute_force():
    random = np.random.default_rng(4)
    for _ in range(40):
        supply, demand, costs = _random_case(random, 2, 3)
        plan = list(transport.cheapest_plan(supply, demand, costs))
        _assert_evened_out(plan, supply, demand)
        givers, takers = (np.repeat(np.arange(len(x)), x) for x in (supply, demand))
        if len(givers) <= 7:
            best = min(costs[givers, list(order)].sum() for order in set(permutations(takers.tolist())))
            assert sum(costs[i, j] * n for i, j, n in plan) == best


def test_no_exchange_shortens_a_large_plan():
    random = np.random.default_rng(5)
    for most in (2, 1000):  # amounts of one run out together all the time
        supply, demand, costs = _random_case(random, 40, most)
        plan = list(transport.cheapest_plan(supply, demand, costs))
        _assert_evened_out(plan, supply, demand)
        # A plan is cheapest if no round trip over open routes, and back over used ones, costs less than nothing.
        n = len(supply)
        away = np.full((n + len(demand),) * 2, np.inf)
        away[:n, n:] = costs
        for i, j, _ in plan:
            away[n + j, i] = -costs[i, j]
        for k in range(len(away)):
            away = np.minimum(away, away[:, k:k + 1] + away[k])
        assert away.diagonal().min() >= 0


def test_every_dock_starts_the_next_day_as_it_started_this_one(spark, sf_dir, data_root):
    for tables in (sf_dir, str(data_root / "odd")):
        docks = jobs.dim_station(spark, tables).where("latitude between -90 and 90 and longitude between -180 and 180")
        valid = {r.id for r in docks.collect()}
        trips = jobs.clean_trip_rows(spark, tables).where("start_time is not null")
        left = Counter()
        for r in trips.select(F.to_date("start_time").alias("date"), "start_station_id", "end_station_id").collect():
            if {r.start_station_id, r.end_station_id} <= valid:
                left[r.date, r.start_station_id] -= 1
                left[r.date, r.end_station_id] += 1
        rows = jobs.plan_dock_rebalancing(spark, tables).collect()
        assert rows and len({r[:3] for r in rows}) == len(rows)
        for r in rows:
            assert left[r.date, r.from_station_id] >= r.bikes > 0 > left[r.date, r.to_station_id] and r.distance_m >= 0
            left[r.date, r.from_station_id] -= r.bikes
            left[r.date, r.to_station_id] += r.bikes
        assert not any(left.values())
    assert jobs.plan_dock_rebalancing(spark, sf_dir).limit(0).columns == ["date", "from_station_id", "to_station_id", "bikes", "distance_m"]
