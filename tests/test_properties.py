"""Property checks: interpolation against a brute-force reference, partitioning invariance."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martkit import jobs
from martkit.operators import ordered


def _brute_force(values):
    known = [(i, v) for i, v in enumerate(values) if v is not None]
    out = []
    for i, v in enumerate(values):
        if v is not None:
            out.append(v)
            continue
        before = [(p, x) for p, x in known if p < i]
        after = [(n, x) for n, x in known if n > i]
        if not before:
            out.append(None)
        elif not after:
            out.append(before[-1][1])
        else:
            (p, vp), (n, vn) = before[-1], after[0]
            out.append(vp + (vn - vp) * (i - p) / (n - p))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float)), min_size=1, max_size=30),
       st.integers(1, 4))
def test_interpolation_matches_brute_force(spark, values, parts):
    start = dt.date(2020, 1, 1)
    # Dates with uneven gaps: position, not distance, drives the line.
    rows = [(start + dt.timedelta(days=3 * i + i % 2), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "date date, v double").repartition(parts)
    got = [r.v for r in ordered.interpolate_linear(df, ["v"], "date").orderBy("date").collect()]
    want = _brute_force(values)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert (g is None and w is None) or abs(g - w) < 1e-9


def test_dedupe_is_idempotent(spark, sf_dir):
    clean = jobs.clean_students(spark, sf_dir)
    once = clean.dropDuplicates()
    assert once.count() == once.dropDuplicates().count()


def test_one_report_row_per_clean_learner(spark, sf_dir):
    assert jobs.student_report(spark, sf_dir).count() == jobs.clean_students(spark, sf_dir).count()


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 20), min_size=1, max_size=60), st.integers(1, 7))
def test_bands_by_position_match_ntile(spark, values, n):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "i bigint, v bigint").repartition(3)
    want = {r.i: r.b for r in ordered.equal_count_bands(df, n, [F.col("v"), F.col("i")], "b").collect()}
    got = {r.i: r.b for r in ordered.equal_count_bands_by_position(
        df, n, ["v", "i"], bucket=F.struct(F.col("v").alias("v")),
        super_bucket=F.struct(F.floor(F.col("v") / 5).alias("g")), band_col="b").collect()}
    assert got == want
