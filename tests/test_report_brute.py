"""Network, quarantine, state and serving-view reports against plain-Python brute force."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import duckdb
import pytest

import brute
from seismolake.operators import route
from seismolake.plans import curation_jobs, stream_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    data_dir = f"{data_root}/{request.param}"
    return data_dir, brute.deliveries(data_dir)


def _net(d):
    n = d["net"]
    return n if n is None or isinstance(n, str) else json.dumps(n)


def _close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_noise_rate_by_network(spark, case):
    data_dir, ds = case
    per = defaultdict(lambda: [0, 0, set()])
    for d in ds:
        if d["route"] in ("dead", "accepted"):
            p = per[_net(d)]
            p[0] += 1
            p[1] += d["route"] == "dead"
            p[2].add(d["quake_id"])
    got = {r.network: r for r in stream_jobs.noise_rate_by_network(spark, data_dir).collect()}
    assert set(got) == set(per)
    for net, (n, dead, ids) in per.items():
        r = got[net]
        assert (r.deliveries, r.dead, r.events) == (n, dead, len(ids))
        assert _close(r.noise_rate, dead / n)


def test_network_activity_daily(spark, case):
    data_dir, ds = case
    per = defaultdict(lambda: [set(), set(), None, set()])
    for d in ds:
        if d["route"] != "accepted":
            continue
        t = d["event_time_ms"]
        day = brute.utc(t).strftime("%Y-%m-%d") if t is not None else None
        p = per[(_net(d), day)]
        p[0].add(d["quake_id"])
        if d["updated_ms"] is not None:
            p[1].add((d["quake_id"], d["updated_ms"]))
        if d["mag"] is not None:
            p[2] = d["mag"] if p[2] is None else max(p[2], d["mag"])
            if d["mag"] >= 4.5:
                p[3].add(d["quake_id"])
    want = {k: (len(v[0]), len(v[1]), v[2], len(v[3])) for k, v in per.items()}
    got = {
        (r.network, r.event_dt): (r.events, r.revisions, r.max_mag, r.significant_events)
        for r in stream_jobs.network_activity_daily(spark, data_dir).collect()
    }
    assert got == want


def test_malformed_dead_letters(spark, case):
    data_dir, ds = case
    want = {
        d["seq"]: ("malformed_record", None, None, None, d["seq"], d["processed_ms"], d["data"])
        for d in ds
        if d["route"] == "malformed"
    }
    got = {r.message_id: tuple(r) for r in stream_jobs.malformed_dead_letters(spark, data_dir).collect()}
    assert got == want


def test_magnitude_quantiles_are_within_rank_error(spark, case):
    data_dir, ds = case
    mags = defaultdict(list)
    for d in ds:
        if d["route"] == "accepted" and d["mag"] is not None:
            mags[_net(d)].append(d["mag"])
    got = {r.network: r for r in stream_jobs.magnitude_quantiles_approx(spark, data_dir).collect()}
    assert set(got) == set(mags)
    for net, values in mags.items():
        values.sort()
        n = len(values)
        r = got[net]
        assert r.n == n
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (net, q, v)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def _last_accepted(ds):
    last = {}
    for d in ds:
        if d["route"] != "accepted":
            continue
        k = d["quake_id"]
        if k not in last or (d["processed_ms"], d["seq"]) > (last[k]["processed_ms"], last[k]["seq"]):
            last[k] = d
    return last


def test_latest_state_merge(spark, case):
    data_dir, ds = case
    snap = duckdb.sql(f"SELECT quake_id, updated_at, payload FROM read_parquet('{data_dir}/quake_state.parquet')").fetchall()
    want = {q: (q, u, p) for q, u, p in snap}
    for q, d in _last_accepted(ds).items():
        want[q] = (q, d["processed_ms"], d["payload"])
    got = [tuple(r) for r in stream_jobs.latest_state_merge(spark, data_dir).collect()]
    assert len(got) == len({r[0] for r in got})
    assert {r[0]: r for r in got} == want


# ---------- serving view reports, over the view's own rows ----------


COLS = [
    "quake_id", "mag", "place", "title", "event_time_ms", "updated_ms", "lon", "lat", "depth_km",
    "event_time", "updated_time", "pipeline_type", "dt", "hour",
]


def _nulls_first(v):
    return (v is not None, v if v is not None else 0)


class _neg:
    """Reverses the order of a sort key, so max() picks the smallest remaining columns."""

    def __init__(self, v):
        self.v = v

    def __lt__(self, other):
        return other.v < self.v

    def __eq__(self, other):
        return self.v == other.v


def test_state_curated_drift(spark, case):
    data_dir, _ = case
    snap = duckdb.sql(f"SELECT quake_id, payload FROM read_parquet('{data_dir}/quake_state.parquet')").fetchall()
    cur = duckdb.sql(
        f"SELECT quake_id, max(updated_ms) FROM read_parquet('{data_dir}/curated_history.parquet') GROUP BY quake_id"
    ).fetchall()
    curated = dict(cur)
    want = {}
    for q, payload in snap:
        if q not in curated:
            continue
        try:
            doc = json.loads(payload) if payload is not None else None
        except ValueError:
            doc = None
        s = brute.as_truncated(brute._get(doc, "feature", "properties", "updated")) if isinstance(doc, dict) else None
        c = curated[q]
        if s == c:
            continue
        older = (s < c) if (s is not None and c is not None) else (s is None)
        want[q] = (s, c, older)
    got = {
        r.quake_id: (r.state_updated_ms, r.curated_updated_ms, r.state_is_older)
        for r in curation_jobs.state_curated_drift(spark, data_dir).collect()
    }
    assert got == want


def test_republish_key_reads_payloads_with_bare_nan(spark):
    from pyspark.sql import functions as F

    from seismolake.operators import replay

    # Made-up payloads: a bare NaN magnitude, an empty id and a numeric id.
    rows = [
        ('{"feature":{"id":"ab","properties":{"mag":NaN}}}',),
        ('{"feature":{"id":""}}',),
        ('{"feature":{"id":7}}',),
        ("not json",),
    ]
    df = spark.createDataFrame(rows, "payload string")
    got = [r.k for r in df.select(replay.republish_key(F.col("payload")).alias("k")).collect()]
    assert got == ["ab", "replay", "replay", "replay"]


# ---------- inventory, quality, serving zone and reroute ----------


def _json_type(v):
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def _walk(v, path, seen):
    if path:
        seen.add((path, _json_type(v)))
    if isinstance(v, dict):
        for k, x in v.items():
            _walk(x, f"{path}.{k}" if path else k, seen)
    elif isinstance(v, list):
        for x in v:
            _walk(x, f"{path}[]", seen)


def test_raw_field_inventory(spark, case):
    data_dir, _ = case
    counts = defaultdict(int)
    bodies = duckdb.sql(f"SELECT body FROM read_parquet('{data_dir}/raw_archive.parquet')").fetchall()
    for (body,) in bodies:
        try:
            doc = json.loads(body) if body is not None else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            counts[("", "invalid")] += 1
            continue
        seen = set()
        _walk(doc, "", seen)
        for k in seen:
            counts[k] += 1
    got = {(r.path, r.json_type): r.rows for r in curation_jobs.raw_field_inventory(spark, data_dir).collect()}
    assert got == dict(counts)


def test_feature_quality_report(spark, case):
    data_dir, ds = case
    per = defaultdict(lambda: [0] * 7)
    for d in ds:
        p = per[d["dt"]]
        p[0] += 1
        if not d["ok"]:
            p[1] += 1
            continue
        f = d["feature"] if isinstance(d["feature"], dict) else {}
        props = f.get("properties") if isinstance(f.get("properties"), dict) else {}
        geom = f.get("geometry")
        coords = geom.get("coordinates") if isinstance(geom, dict) else None
        p[2] += d["quake_id"] in (None, "")
        p[3] += d["mag"] is None
        p[4] += isinstance(props.get("mag"), str)
        bad = (
            not isinstance(geom, dict)
            or not isinstance(coords, list)
            or len(coords) < 3
            or d["lat"] is None
            or not -90 <= d["lat"] <= 90
            or d["lon"] is None
            or not -180 <= d["lon"] <= 180
        )
        p[5] += bad
        p[6] += props.get("updated") is None
    got = {
        r.dt: [r.deliveries, r.undecodable, r.missing_id, r.null_mag, r.text_mag, r.bad_coordinates, r.null_updated]
        for r in stream_jobs.feature_quality_report(spark, data_dir).collect()
    }
    assert got == dict(per)


def test_serving_stream_write_holds_flat_hourly_winners(spark, case):
    data_dir, ds = case
    winners = {}
    for d in ds:
        if d["route"] != "accepted":
            continue
        k = (d["dt"], d["hour"], d["quake_id"])
        if k not in winners or (d["processed_ms"], d["seq"]) > (winners[k]["processed_ms"], winners[k]["seq"]):
            winners[k] = d
    flat = ["quake_id", "mag", "place", "title", "event_time_ms", "updated_ms", "lon", "lat", "depth_km"]
    want = {
        k: (*[d[c] if c not in ("place", "title") or d[c] is None or isinstance(d[c], str) else json.dumps(d[c]) for c in flat], "stream")
        for k, d in winners.items()
    }
    got = {
        (r.dt, r.hour, r.quake_id): (*[r[c] for c in flat], r.pipeline_type)
        for r in stream_jobs.serving_stream_write(spark, data_dir).collect()
    }
    assert got == want


def test_replay_reroute(spark, case):
    from seismolake.plans import replay_jobs

    data_dir, _ = case
    republished = replay_jobs.replay_republish(spark, data_dir).collect()
    want = {}
    for r in republished:
        doc = json.loads(r.payload)
        feature = doc.get("feature") if isinstance(doc.get("feature"), dict) else {}
        f = brute.flat(feature, integral=True)
        if f["quake_id"] in (None, ""):
            route_name = "dropped"
        elif f["mag"] is not None and f["mag"] < 1:
            route_name = "dead"
        else:
            route_name = "accepted"
        alert = route_name == "accepted" and f["mag"] is not None and f["mag"] >= 4.5
        want[r.message_id] = (f["quake_id"], f["mag"], route_name, alert)
    got = {r.message_id: (r.quake_id, r.mag, r.route, r.alert) for r in replay_jobs.replay_reroute(spark, data_dir).collect()}
    assert got == want
