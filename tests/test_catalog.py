"""Named tables and lasting views, loads that happen whole or not at all, untyped CSV, and operators built for size."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit import jobs
from martkit.operators import graph, ordered, profile, spatial
from martkit.plans import deliveries, fleet, students
from martkit.sources import named
from tests.oracle import assert_same_rows


@pytest.fixture
def many_ranges(spark):
    """Keep Spark from merging small shuffle partitions, so that small tables are spread like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def _measures(df, name):
    label, *measures = df.columns
    return {(name, str(r[label]), m): None if r[m] is None else float(f"{r[m]:.9g}") for r in df.collect() for m in measures}


def test_a_table_with_new_columns_replaces_the_old_one(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS mart_columns LOCATION '{scratch}/db'")
    for k, columns in enumerate((["id"], ["id"], ["id", "more"])):
        rows = spark.range(k + 1).select(*[F.col("id").alias(c) for c in columns])
        rows.write.parquet(f"{scratch}/{k}")
        named.point_table(spark, "mart_columns.t", rows.schema, f"{scratch}/{k}")
        table = spark.newSession().table("mart_columns.t")
        assert (table.columns, table.count()) == (columns, k + 1)


# Made-up deliveries: columns in two orders, a word and a wide number late in the last file, a quoted line break.
FILES = {"a.csv": 'id,size,word,void\n1,2,x,\n+2,NA,"line\nbreak",NULL\n', "b.csv": "word,id,size\n7,3,4.5e1\n,99999999999999999999,None\nNA,-4,5\n",
         "c.csv": "id,size,word,void\n"}


def test_quantiles_of_distinct_values(spark, many_ranges):
    random = np.random.default_rng(2)
    x, y = random.permutation(50_000) / 7, random.integers(0, 5, 50_000)
    df = spark.createDataFrame([(float(a), int(b) if b else None, None) for a, b in zip(x, y)], "x double, y int, z double").repartition(8)
    p = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    found = {r.column_name: list(r)[1:] for r in profile.exact_quantiles(df, ["x", "y", "z"], p).collect()}
    assert found.keys() == {"x", "y"}
    assert np.allclose(found["x"], np.quantile(x, p)) and np.allclose(found["y"], np.quantile(y[y > 0], p))


def test_one_series_is_filled_by_several_tasks(spark, many_ranges):
    random = np.random.default_rng(9)
    rows = [(s, i, None if 3000 < i < 9000 or random.random() < 0.6 else float(i * i % 97), None)
            for s, n in (("a", 12_000), (None, 500), ("b", 1)) for i in range(n)]
    df = spark.createDataFrame(rows, "series string, at long, x double, y double")
    args = ["x", "y"], "at", ["series"]
    assert ordered.in_ranges(df, [F.col("series"), F.col("at")]).select("__range").distinct().count() > 2
    got, want = (sorted(map(str, f(df, *args).collect())) for f in (ordered.interpolate_long_series, ordered.interpolate_linear))
    assert got == want


def test_rows_are_numbered_in_order(spark, many_ranges):
    df = spark.range(0, 20_000, 1, 8).select(((F.col("id") * 7919) % 5000).alias("v"))
    got = [(r.n, r.v) for r in ordered.number_rows(df, [F.desc("v")], "n").collect()]
    assert sorted(got) == list(zip(range(1, 20_001), sorted((v for _, v in got), reverse=True)))


def test_long_chains_are_connected_in_few_rounds(spark, monkeypatch):
    rounds, star_round = [], graph._star_round
    monkeypatch.setattr(graph, "_star_round", lambda edges: rounds.append(1) or star_round(edges))
    names = np.random.default_rng(6).permutation(1000).tolist()
    edges = spark.createDataFrame([*zip(names[:600], names[1:601]), *zip(names[601:-1], names[602:])], "src long, dst long")
    found = {r.node: r.component for r in graph.connected_components(spark.range(1001).toDF("node"), edges).collect()}
    assert found == {**{i: min(names[:601]) for i in names[:601]}, **{i: min(names[601:]) for i in names[601:]}, 1000: 1000}
    assert len(rounds) <= 12


def test_nearest_places_equal_brute_force_all_round_the_globe(spark):
    random = np.random.default_rng(8)
    places = [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(random.normal(10, 0.05, 200), random.normal(180, 0.05, 200) % 360 - 180))]
    places += [(300 + i, 90.0 - i / 100, i * 77.0 % 360 - 180) for i in range(10)] + [(400 + i, -33.0, 151.0) for i in range(12)]
    odd = [(500, None, 1.0), (501, 91.0, 0.0), (502, float("nan"), 0.0), (None, 1.0, 1.0)]
    df = spark.createDataFrame(places + odd, "id long, latitude double, longitude double")
    got = {(r.id, r["rank"]): (r.neighbour_id, r.distance_m) for r in spatial.nearest_places(df, 3).collect()}
    assert len(got) == 3 * len(places)
    ids, lat, lon = (np.array(x) for x in zip(*places))
    lat, lon = np.radians(lat), np.radians(lon)
    for k, i in enumerate(ids.tolist()):
        h = np.sin((lat - lat[k]) / 2) ** 2 + np.cos(lat) * np.cos(lat[k]) * np.sin((lon - lon[k]) / 2) ** 2
        away = 2 * spatial.EARTH_RADIUS * np.arcsin(np.sqrt(h))
        away[k] = np.inf
        best = np.sort(away)[:3]
        assert np.allclose([got[i, r][1] for r in (1, 2, 3)], best, rtol=1e-6, atol=1e-3)
    assert [got[405, r][0] for r in (1, 2, 3)] == [400, 401, 402]
    assert spatial.nearest_places(df.where("id < 2"), 3).count() == 2 and spatial.nearest_places(df.where("false"), 3).count() == 0


CASES = {"nearest_docks": fleet.NEAREST_DOCKS_SQL, "bikes_docked_overnight": fleet.BIKES_DOCKED_OVERNIGHT_SQL,
         "release_anonymous_learners": students.RELEASE_ANONYMOUS_LEARNERS_SQL}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, folder):
    tables = str(data_root / folder)
    assert_same_rows(getattr(jobs, name)(spark, tables), tables, CASES[name])


def test_deliveries_loaded_one_by_one_give_the_same_changes(spark, sf_dir, scratch):
    trips = jobs.clean_trip_rows(spark, sf_dir)
    files = sorted(r[0] for r in trips.select("source_file").distinct().collect())
    for part in ([files[3]], files[:3], files[4:], [files[0]]):
        fleet.store_deliveries(fleet.monthly_trips(trips.where(F.col("source_file").isin(part))), f"{scratch}/deliveries")
    got = fleet.monthly_restatements(spark.read.parquet(f"{scratch}/deliveries"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, jobs.restate_monthly_trips(spark, sf_dir).collect()))
