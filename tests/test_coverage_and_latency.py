"""Curated coverage gaps on hand-built rows, and feed latency per network against brute force."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import brute
from seismolake.operators import serve
from seismolake.plans import stream_jobs


def test_coverage_gaps_compare_hours_as_numbers(spark):
    routed = spark.createDataFrame(
        [
            (1, "a", "accepted", "2026-03-01", "5"),
            (1, "a", "accepted", "2026-03-01", "5"),  # a redelivered copy
            (2, "b", "accepted", "2026-03-01", "5"),
            (3, "a", "accepted", "2026-03-01", "6"),
            (4, "c", "accepted", "2026-03-01", "7"),
            (5, "c", "accepted", "2026-03-01", "7"),
            (6, "d", "dead", "2026-03-01", "8"),
            (7, None, "malformed", "2026-03-01", "9"),
            (8, "e", "accepted", "2026-03-02", "0"),
        ],
        "seq BIGINT, quake_id STRING, route STRING, dt STRING, hour STRING",
    )
    history = spark.createDataFrame(
        [
            ("2026-03-01", "05"),
            ("2026-03-01", "x"),
            ("2026-03-01", None),
            (None, "7"),
            ("2026-03-02", "00"),
            ("2026-03-03", "6"),
        ],
        "dt STRING, hour STRING",
    )
    got = sorted(tuple(r) for r in serve.curated_coverage_gaps(routed, history).collect())
    assert got == [("2026-03-01", "6", 1, 1), ("2026-03-01", "7", 2, 1)]


def test_route_latency_by_network_matches_python(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = f"{data_root}/{folder}"
        lat = defaultdict(list)
        for d in brute.deliveries(data_dir):
            if d["route"] == "accepted" and d["updated_ms"] is not None:
                n = d["net"]
                n = n if n is None or isinstance(n, str) else json.dumps(n)
                lat[(n, d["dt"])].append(d["processed_ms"] - d["updated_ms"])
        rows = stream_jobs.route_latency_by_network(spark, data_dir).collect()
        assert {(r.network, r.dt) for r in rows} == set(lat)
        for r in rows:
            values = sorted(lat[(r.network, r.dt)])
            n = len(values)
            assert r.n == n and r.max_latency_ms == values[-1]
            for p, v in ((0.5, r.p50_ms), (0.99, r.p99_ms)):
                target = math.ceil(p * n)
                ranks = [i + 1 for i, x in enumerate(values) if x == v]
                assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
