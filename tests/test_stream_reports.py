"""Stream jobs checked against plain-Python brute force over the same tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

import brute
from seismolake.plans import stream_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    data_dir = f"{data_root}/{request.param}"
    return data_dir, brute.deliveries(data_dir)


def _by(rows, key):
    return {key(r): r for r in rows}


def test_flatten_stream_matches_python(spark, case):
    data_dir, ds = case
    got = _by(stream_jobs.flatten_stream(spark, data_dir).collect(), lambda r: r.seq)
    want = [d for d in ds if d["route"] == "accepted"]
    assert len(got) == len(want)
    for d in want:
        g = got[d["seq"]]
        for c in ["quake_id", "mag", "place", "title", "event_time_ms", "updated_ms", "lon", "lat", "depth_km", "dt", "hour"]:
            assert getattr(g, c) == d[c], (d["seq"], c, getattr(g, c), d[c])
        assert g.pipeline_type == "stream"


def _subject(d) -> str:
    mag = brute._get(d["feature"], "properties", "mag")
    text = str(mag) if isinstance(mag, int) and not isinstance(mag, bool) else repr(d["mag"])
    return "Earthquake Alert | M " + text


def test_significant_alerts_text(spark, case):
    data_dir, ds = case
    got = _by(stream_jobs.significant_alerts(spark, data_dir).collect(), lambda r: r.seq)
    want = [d for d in ds if d["alert"]]
    assert len(got) == len(want)
    for d in want:
        g = got[d["seq"]]
        assert g.subject == _subject(d)
        assert g.time == brute.utc(d["processed_ms"]).isoformat()
        assert g.magnitude == d["mag"] and g.quake_id == d["quake_id"]


def test_decode_records(spark, case):
    data_dir, ds = case
    got = _by(stream_jobs.decode_records(spark, data_dir).collect(), lambda r: r.seq)
    assert len(got) == len(ds)
    for d in ds:
        g = got[d["seq"]]
        assert g.ok == d["ok"]
        assert g.payload == d["payload"]
        if d["ok"]:
            env, _ = brute.decode(d["data"])
            assert g.source == env.get("source")
            assert g.ingested_at_epoch_ms == env.get("ingested_at_epoch_ms")
            if env.get("feature") is None:
                assert g.feature is None
        else:
            assert g.feature is None and g.source is None


def test_latest_revision_state(spark, case):
    data_dir, ds = case
    best = {}
    for d in ds:
        if d["route"] != "accepted":
            continue
        k = (d["updated_ms"] is not None, d["updated_ms"] or 0, d["processed_ms"], d["seq"])
        if d["quake_id"] not in best or k > best[d["quake_id"]][0]:
            best[d["quake_id"]] = (k, d)
    got = _by(stream_jobs.latest_revision_state(spark, data_dir).collect(), lambda r: r.quake_id)
    assert set(got) == set(best)
    for q, (_, d) in best.items():
        assert (got[q].updated_ms, got[q].mag, got[q].updated_at, got[q].payload) == (
            d["updated_ms"], d["mag"], d["processed_ms"], d["payload"]
        )


def test_stale_state_report(spark, case):
    data_dir, ds = case
    last, newest = {}, defaultdict(lambda: None)
    for d in ds:
        if d["route"] != "accepted":
            continue
        q = d["quake_id"]
        if q not in last or (d["processed_ms"], d["seq"]) > (last[q]["processed_ms"], last[q]["seq"]):
            last[q] = d
        if d["updated_ms"] is not None and (newest[q] is None or d["updated_ms"] > newest[q]):
            newest[q] = d["updated_ms"]
    want = {
        q: (w["updated_ms"], newest[q], w["processed_ms"])
        for q, w in last.items()
        if newest[q] is not None and (w["updated_ms"] is None or w["updated_ms"] < newest[q])
    }
    got = {r.quake_id: (r.state_updated_ms, r.newest_updated_ms, r.state_at) for r in stream_jobs.stale_state_report(spark, data_dir).collect()}
    assert got == want


def test_late_deliveries_daily(spark, case):
    data_dir, ds = case
    rows = sorted(
        (d for d in ds if d["route"] in ("dead", "accepted") and d["updated_ms"] is not None),
        key=lambda d: (d["processed_ms"], d["seq"]),
    )
    seen_max, per_day = {}, defaultdict(lambda: [0, 0, 0, None, 0])
    for d in rows:
        lag = d["processed_ms"] - d["updated_ms"]
        acc = per_day[d["dt"]]
        acc[0] += 1
        acc[1] += lag > 3_600_000
        acc[2] += lag > 86_400_000
        acc[3] = lag if acc[3] is None else max(acc[3], lag)
        prev = seen_max.get(d["quake_id"])
        acc[4] += prev is not None and d["updated_ms"] < prev
        seen_max[d["quake_id"]] = d["updated_ms"] if prev is None else max(prev, d["updated_ms"])
    got = {r.dt: [r.deliveries, r.late, r.very_late, r.max_lag_ms, r.stale] for r in stream_jobs.late_deliveries_daily(spark, data_dir).collect()}
    assert got == {k: list(v) for k, v in per_day.items()}


def test_delivery_bursts(spark, case):
    data_dir, ds = case
    per_event = defaultdict(list)
    for d in ds:
        if d["route"] in ("dead", "accepted"):
            per_event[d["quake_id"]].append(d)
    want = set()
    for q, items in per_event.items():
        items.sort(key=lambda d: (d["processed_ms"], d["seq"]))
        burst = [items[0]]
        for d in items[1:]:
            if d["processed_ms"] - burst[-1]["processed_ms"] > 3_600_000:
                want.add((q, burst[0]["processed_ms"], burst[-1]["processed_ms"], len(burst), len({b["updated_ms"] for b in burst if b["updated_ms"] is not None})))
                burst = [d]
            else:
                burst.append(d)
        want.add((q, burst[0]["processed_ms"], burst[-1]["processed_ms"], len(burst), len({b["updated_ms"] for b in burst if b["updated_ms"] is not None})))
    got = {tuple(r) for r in stream_jobs.delivery_bursts(spark, data_dir).collect()}
    assert got == want


def test_threshold_crossings_and_first_alerts(spark, case):
    data_dir, ds = case
    acc = defaultdict(list)
    for d in ds:
        if d["route"] == "accepted" and d["mag"] is not None:
            acc[d["quake_id"]].append(d)
    want = {}
    for q, items in acc.items():
        mags = [d["mag"] for d in items]
        if max(mags) >= 4.5 and min(mags) < 4.5:
            first = min(items, key=lambda d: (d["processed_ms"], d["seq"]))
            want[q] = (min(mags), max(mags), min(d["processed_ms"] for d in items if d["mag"] >= 4.5), "upgraded" if first["mag"] < 4.5 else "downgraded")
    got = {r.quake_id: (r.min_mag, r.max_mag, r.first_alert_ms, r.direction) for r in stream_jobs.threshold_crossing_revisions(spark, data_dir).collect()}
    assert got == want
    alerts = defaultdict(list)
    for d in ds:
        if d["alert"]:
            alerts[d["quake_id"]].append(d)
    want_first = {}
    for q, items in alerts.items():
        f = min(items, key=lambda d: (d["processed_ms"], d["seq"]))
        want_first[q] = (f["seq"], f["processed_ms"], f["mag"], len(items), max(d["mag"] for d in items))
    got_first = {r.quake_id: (r.first_seq, r.first_processed_ms, r.magnitude, r.alert_count, r.max_magnitude) for r in stream_jobs.first_alert_per_event(spark, data_dir).collect()}
    assert got_first == want_first


def test_stream_revision_dedup(spark, case):
    data_dir, ds = case
    groups = defaultdict(list)
    for d in ds:
        if d["route"] == "accepted" and d["updated_ms"] is not None:
            groups[(d["quake_id"], d["updated_ms"])].append(d)
    want = {}
    for k, items in groups.items():
        f = min(items, key=lambda d: (d["processed_ms"], d["seq"]))
        want[k] = (f["seq"], f["processed_ms"], f["mag"], len(items), max(d["processed_ms"] for d in items))
    got = {(r.quake_id, r.updated_ms): (r.first_seq, r.first_processed_ms, r.mag, r.copies, r.last_processed_ms) for r in stream_jobs.stream_revision_dedup(spark, data_dir).collect()}
    assert got == want


def test_approximate_reports_within_bounds(spark, case):
    data_dir, ds = case
    events, lags = defaultdict(set), defaultdict(list)
    for d in ds:
        if d["route"] in ("dead", "accepted"):
            events[d["dt"]].add(d["quake_id"])
            if d["updated_ms"] is not None:
                lags[d["dt"]].append(float(d["processed_ms"] - d["updated_ms"]))
    for r in stream_jobs.approx_distinct_events_daily(spark, data_dir).collect():
        exact = len(events[r.dt])
        assert abs(r.approx_events - exact) <= 0.05 * exact
    for r in stream_jobs.delivery_lag_percentiles(spark, data_dir).collect():
        values = sorted(lags[r.dt])
        n = len(values)
        assert r.n == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_sample_is_reproducible_and_sized(spark, case):
    data_dir, ds = case
    first = sorted(r.seq for r in stream_jobs.stratified_delivery_sample(spark, data_dir).collect())
    second = sorted(r.seq for r in stream_jobs.stratified_delivery_sample(spark, data_dir).collect())
    assert first == second and len(set(first)) == len(first)
    per_day = defaultdict(int)
    for d in ds:
        per_day[d["dt"]] += 1
    picked = defaultdict(int)
    for r in stream_jobs.stratified_delivery_sample(spark, data_dir).collect():
        picked[r.dt] += 1
    for day, n in per_day.items():
        assert abs(picked[day] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_volume_anomalies(spark, case):
    data_dir, ds = case
    counts = defaultdict(int)
    for d in ds:
        counts[d["processed_ms"] // 3_600_000] += 1
    lo, hi = min(counts), max(counts)
    series = [(h, counts.get(h, 0)) for h in range(lo, hi + 1)]
    want = set()
    for i in range(24, len(series)):
        prev = [c for _, c in series[i - 24 : i]]
        mean = sum(prev) / 24
        std = math.sqrt(sum((c - mean) ** 2 for c in prev) / 24)
        if std > 0 and (series[i][1] - mean) / std > 3:
            t = brute.utc(series[i][0] * 3_600_000)
            want.add((t.strftime("%Y-%m-%d"), str(t.hour), series[i][1]))
    got = {(r.dt, r.hour, r.deliveries) for r in stream_jobs.delivery_volume_anomalies(spark, data_dir).collect()}
    assert got == want
