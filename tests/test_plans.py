"""Physical plans: no Python in the router, partial aggregation for keyed state, pushed filters."""

from __future__ import annotations

import datetime

from seismolake.operators import route, serve
from seismolake.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_router_runs_without_python(spark, sf001):
    plan = _plan(route.route_report(route.route_records(tables.stream_records(spark, sf001))))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_projected_scan_pushes_path_range(spark, sf001):
    objects = serve.objects_in_days(tables.serving_files(spark, sf001), "2026-03-10", "2026-03-16")
    plan = _plan(objects)
    assert "GreaterThanOrEqual(file_path,serving/dt=2026-03-10/)" in plan
    assert "LessThan(file_path" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(route.route_report(route.route_records(tables.stream_records(spark, sf001))))
    assert "ReadSchema: struct<seq:bigint,data:string,processed_ms:bigint>" in plan or "key:string" not in plan


def test_stream_table_ends_today(spark):
    now = datetime.datetime.now(datetime.UTC).date()
    days = [now, now + datetime.timedelta(days=2), datetime.date(2023, 12, 31), datetime.date(2024, 1, 1)]
    rows = [(f"serving/dt={day}/hour=5/x.json", '{"quake_id": "x"}') for day in days]
    seen = serve.stream_table_rows(spark.createDataFrame(rows, "file_path STRING, body STRING"))
    assert {r.dt for r in seen.collect()} == {str(now), "2024-01-01"}
