"""Physical-plan properties that keep the jobs scalable: pruning, pushdown, few exchanges."""

from __future__ import annotations

import re

from martkit import jobs


def _final_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def test_trip_scan_prunes_columns_and_pushes_filter(spark, sf_dir):
    plan = _final_plan(jobs.trips_per_hour(spark, sf_dir))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all(set(s.split(",")) <= {"start_time", "user_type"}
                         for s in (re.sub(r"#\d+L?", "", x) for x in scans))
    assert "IsNotNull(user_type)" in plan


def test_demand_reports_never_window_over_trips(spark, sf_dir):
    for name in ("trips_per_month", "trips_per_season", "avg_duration_per_month", "trips_per_hour"):
        assert "Window" not in _final_plan(getattr(jobs, name)(spark, sf_dir)), name


def test_fact_ids_exchange_trips_once_on_bucket(spark, sf_dir):
    plan = _final_plan(jobs.fact_trip(spark, sf_dir))
    lines = plan.splitlines()
    on_bucket = [x for x in lines if "Exchange hashpartitioning(__bucket" in x]
    assert len(on_bucket) == 1
    assert not [x for x in lines if "BroadcastExchange" in x and "start_station_id" in x]
    assert "ShuffledHashJoin [__bucket" in plan


def test_learner_lookups_are_left_joined(spark, sf_dir):
    assert _final_plan(jobs.student_report(spark, sf_dir)).count("LeftOuter") == 2
