"""Mart build, estimates, the dock network, streams, incremental loads and models."""

from __future__ import annotations

import re
import shutil
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit import jobs
from martkit.plans import estimates, incremental, network, rentals
from martkit.streaming import trips as trip_streams
from tests.oracle import assert_same_rows, rows_of_spark


def test_distinct_bikes_within_five_percent(spark, sf_dir):
    est = {r.date: r.distinct_bikes for r in jobs.approx_distinct_bikes_per_day(spark, sf_dir).collect()}
    clean = jobs.clean_trip_rows(spark, sf_dir).where(F.col("start_time").isNotNull())
    exact = {r.d: r.n for r in clean.groupBy(F.to_date("start_time").alias("d"))
             .agg(F.count_distinct("bike_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_duration_quantiles_are_near_rank(spark, sf_dir):
    got = jobs.approx_duration_quantiles(spark, sf_dir).collect()
    clean = jobs.clean_trip_rows(spark, sf_dir).where(F.col("start_time").isNotNull())
    per = clean.groupBy(F.year("start_time").alias("y"), F.month("start_time").alias("m")).agg(
        F.sort_array(F.collect_list("trip_duration")).alias("v")).collect()
    durations = {(r.y, r.m): np.array(r.v) for r in per}
    for row in got:
        v = durations[(row.year, row.month)]
        n = len(v)
        assert row.trip_count == n
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75), (0.95, row.q95)):
            lo, hi = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right")
            assert hi > lo, "not an actual duration"
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_routes_thresholds(spark, sf_dir):
    clean = jobs.clean_trip_rows(spark, sf_dir)
    n = clean.count()
    exact = {(r.start_station_id, r.end_station_id): r["count"]
             for r in clean.groupBy("start_station_id", "end_station_id").count().collect()}
    found = {(r.start_station_id, r.end_station_id): r.est_trips
             for r in jobs.approx_top_routes(spark, sf_dir).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= found.keys()
    assert all(exact[k] >= 0.009 * n and abs(exact[k] - e) <= 0.001 * n for k, e in found.items())


def test_heavy_routes_small_counters(spark):
    # Few counters force the summary to evict keys; the bounds must still hold.
    rows = [(i % 3, 0) for i in range(3000)] + [(10 + i, 1) for i in range(2000)]
    df = spark.createDataFrame(rows, "start_station_id long, end_station_id long").repartition(4)
    from martkit.operators import sketches
    est = {(r.start_station_id, r.end_station_id): r.est
           for r in sketches.heavy_hitters(df, ["start_station_id", "end_station_id"], k=20).collect()}
    for key in [(0, 0), (1, 0), (2, 0)]:
        assert 1000 - 5000 / 21 <= est[key] <= 1000


def _pagerank_numpy(clean_rows, damping=0.85):
    nodes = sorted({r.start_station_id for r in clean_rows} | {r.end_station_id for r in clean_rows})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for r in clean_rows:
        if r.start_station_id != r.end_station_id:
            w[index[r.start_station_id], index[r.end_station_id]] += 1
    out = w.sum(axis=1)
    p = np.full(n, 1.0 / n)
    for _ in range(1000):
        share = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
        nxt = (1 - damping) / n + damping * (p @ share + p[out == 0].sum() / n)
        if np.abs(nxt - p).sum() < 1e-14:
            p = nxt
            break
        p = nxt
    return dict(zip(nodes, p))


def test_pagerank_matches_dense_power_iteration(spark, small_dir):
    rows = jobs.clean_trip_rows(spark, small_dir).select("start_station_id", "end_station_id").collect()
    want = _pagerank_numpy(rows)
    got = jobs.station_pagerank(spark, small_dir).collect()
    assert len(got) == len(want)
    assert abs(sum(r.score for r in got) - 1) < 1e-9
    for r in got:
        assert abs(r.score - want[r.station_id]) < 1e-9
    ranks = sorted(got, key=lambda r: r.rank)
    assert [r.rank for r in ranks] == list(range(1, len(got) + 1))
    assert all(a.score >= b.score for a, b in zip(ranks, ranks[1:]))


def test_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (7, 8), (9, 9), (5, 4)]
    df = spark.createDataFrame([(a, b) for a, b in edges], "start_station_id long, end_station_id long")
    from martkit.plans import network
    got = {r.station_id: (r.component_id, r.component_size) for r in network.station_components(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 7: (7, 2), 8: (7, 2), 9: (9, 1), 4: (4, 2), 5: (4, 2)}


def _split_landing(spark, sf_dir, landing: Path):
    raw = jobs.raw(spark, sf_dir, "trip_raw")
    files = sorted(r.source_file for r in raw.select("source_file").distinct().collect())
    first = files[: len(files) // 2]
    raw.where(F.col("source_file").isin(first)).write.parquet(str(landing / "part1"))
    raw.where(~F.col("source_file").isin(first)).write.parquet(str(landing / "part2"))


def _deliver(folder: Path, landing: Path, tag: str) -> None:
    for i, part in enumerate(sorted(folder.glob("*.parquet"))):
        shutil.copy(part, landing / f"{tag}-{i}.parquet")


def test_streams_resume_without_double_counting(spark, sf_dir, scratch):
    root = Path(scratch)
    landing, staging = root / "landing", root / "staging"
    _split_landing(spark, sf_dir, staging)
    landing.mkdir()
    _deliver(staging / "part1", landing, "a")
    work = str(root / "work")
    trip_streams.stream_hourly_demand(spark, str(landing), work).count()
    ingest_work = str(root / "ingest")
    trip_streams.stream_trip_ingest(spark, str(landing), ingest_work).count()
    # A restart with no new files must change nothing.
    first = rows_of_spark(trip_streams.stream_hourly_demand(spark, str(landing), work))
    assert first == rows_of_spark(trip_streams.stream_hourly_demand(spark, str(landing), work))
    _deliver(staging / "part2", landing, "b")
    got = trip_streams.stream_hourly_demand(spark, str(landing), work)
    want = jobs.stream_hourly_demand(spark, sf_dir, str(root / "batch"))
    assert sorted(rows_of_spark(got)) == sorted(rows_of_spark(want))
    ingested = trip_streams.stream_trip_ingest(spark, str(landing), ingest_work)
    clean = jobs.clean_trip_rows(spark, sf_dir)
    assert Counter(rows_of_spark(ingested.select(*clean.columns))) == Counter(rows_of_spark(clean))


def test_incremental_load_each_delivery_once(spark, sf_dir, scratch):
    raw = jobs.raw(spark, sf_dir, "trip_raw")
    files = sorted(r.source_file for r in raw.select("source_file").distinct().collect())
    unnamed = F.col("source_file") == files[-1]  # made up: the last delivery comes without a file name
    raw = raw.withColumn("source_file", F.when(~unnamed, F.col("source_file")))
    target = f"{scratch}/inc"
    incremental.load_new_deliveries(spark, raw.where(F.col("source_file").isin(files[:5])), target)
    incremental.load_new_deliveries(spark, raw, target)
    log = incremental.load_new_deliveries(spark, raw, target)
    assert sorted(r.source_file or files[-1] for r in log.collect()) == files
    table = spark.read.parquet(f"{target}/trip")
    clean = rentals.clean_trips(raw)
    assert Counter(rows_of_spark(table.select(*clean.columns))) == Counter(rows_of_spark(clean))


def test_forecast_beats_training_mean(spark, sf_dir):
    f = jobs.forecast_daily_trips(spark, sf_dir)
    mean = f.where("split = 'train'").agg(F.avg("trip_count")).collect()[0][0]
    test = f.where("split = 'test'")
    mae = test.agg(F.avg(F.abs(F.col("predicted_trips") - F.col("trip_count")))).collect()[0][0]
    base = test.agg(F.avg(F.abs(F.lit(mean) - F.col("trip_count")))).collect()[0][0]
    assert mae < base
    assert f.where(F.col("predicted_trips") < 0).count() == 0
    assert f.count() == jobs.dim_weather(spark, sf_dir).count()


def test_usage_clusters_cover_every_dock(spark, sf_dir):
    c = jobs.station_usage_clusters(spark, sf_dir)
    docks = jobs.station_activity(spark, sf_dir).count()
    assert c.count() == docks
    assert {r.profile for r in c.select("profile").distinct().collect()} <= {"commuter", "leisure", "balanced"}


def test_weekly_bikes_within_bounds(spark, sf_dir):
    clean = jobs.clean_trip_rows(spark, sf_dir).where(F.col("start_time").isNotNull())
    week = F.date_trunc("week", "start_time").cast("date")
    exact = {r.w: (r.n, r.t) for r in clean.groupBy(week.alias("w")).agg(
        F.count_distinct("bike_id").alias("n"), F.count(F.lit(1)).alias("t")).collect()}
    got = {r.week_start: (r.distinct_bikes, r.trip_count) for r in jobs.weekly_distinct_bikes(spark, sf_dir).collect()}
    assert got.keys() == exact.keys()
    for w, (n, t) in exact.items():
        assert got[w][1] == t and abs(got[w][0] - n) <= 0.02 * n


def test_incremental_load_recovers_from_unlogged_write(spark, sf_dir, scratch):
    raw = jobs.raw(spark, sf_dir, "trip_raw")
    files = sorted(r.source_file for r in raw.select("source_file").distinct().collect())
    target = f"{scratch}/inc"
    incremental.load_new_deliveries(spark, raw.where(F.col("source_file").isin(files[:3])), target)
    # A run that stopped after writing a delivery's rows but before logging it.
    from martkit.plans import rentals
    orphan = rentals.clean_trips(raw.where(F.col("source_file") == files[3]))
    (orphan.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_file").parquet(f"{target}/trip"))
    incremental.load_new_deliveries(spark, raw, target)
    table = spark.read.parquet(f"{target}/trip")
    clean = jobs.clean_trip_rows(spark, sf_dir)
    assert Counter(rows_of_spark(table.select(*clean.columns))) == Counter(rows_of_spark(clean))


def test_stream_restart_after_failed_batch(spark, sf_dir, scratch):
    root = Path(scratch)
    staging, landing = root / "staging", root / "landing"
    _split_landing(spark, sf_dir, staging)
    landing.mkdir()
    _deliver(staging / "part1", landing, "a")
    _deliver(staging / "part2", landing, "b")
    work = str(root / "work")
    calls = {"n": 0}

    def failing(batch):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("made-up failure in the second micro-batch")
        return trip_streams.hourly_partials(batch)

    stream = trip_streams.trip_stream(spark, str(landing), max_files_per_trigger=1)
    with pytest.raises(Exception):
        trip_streams.run_partials(stream, failing, work)
    stream = trip_streams.trip_stream(spark, str(landing), max_files_per_trigger=1)
    trip_streams.run_partials(stream, trip_streams.hourly_partials, work)
    got = trip_streams.hourly_demand(spark, work)
    assert_same_rows(got, sf_dir, trip_streams.STREAM_HOURLY_DEMAND_SQL)
