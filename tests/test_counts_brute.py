"""Counting reports and curated rows against plain Python over all records."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import duckdb
import pytest

import brute
from seismolake.plans import archive_jobs, curation_jobs, replay_jobs, stream_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    data_dir = f"{data_root}/{request.param}"
    return data_dir, brute.deliveries(data_dir)


def table(data_dir: str, name: str) -> list[dict]:
    found = duckdb.sql(f"SELECT * FROM '{data_dir}/{name}.parquet'")
    return [dict(zip(found.columns, row, strict=True)) for row in found.fetchall()]


def shown(ds: list[dict]) -> dict:
    """Deliveries with an id, per event, in order of arrival."""
    per = defaultdict(list)
    for d in sorted(ds, key=lambda d: (d["processed_ms"], d["seq"])):
        if d["route"] in ("dead", "accepted"):
            per[d["quake_id"]].append(d)
    return per


def test_routes_and_noise_letters(spark, case):
    data_dir, ds = case
    keys = ("seq", "processed_ms", "quake_id", "mag", "route", "alert", "dt", "hour")
    got = {tuple(r) for r in stream_jobs.stream_route(spark, data_dir).collect()}
    assert got == {tuple(d[k] for k in keys) for d in ds}
    letters = {(r.message_id, r.quake_id, r.magnitude, r.payload, r.reason) for r in stream_jobs.noise_dead_letters(spark, data_dir).collect()}
    assert letters == {(d["seq"], d["quake_id"], d["mag"], d["payload"], "low_magnitude_noise") for d in ds if d["route"] == "dead"}


def test_route_counts_overall_and_per_hour(spark, case):
    data_dir, ds = case

    def counts(rows):
        route = Counter(d["route"] for d in rows)
        ids = {d["quake_id"] for d in rows if d["route"] == "accepted"}
        return {"deliveries": len(rows), "alerts": sum(d["alert"] for d in rows)} | {r: route[r] for r in ("malformed", "dropped", "dead", "accepted")}, len(ids)

    total = stream_jobs.route_counts(spark, data_dir).first().asDict()
    want, events = counts(ds)
    accepted = [d for d in ds if d["route"] == "accepted"]
    want |= {"state_rows": events, "accepted_null_mag": sum(d["mag"] is None for d in accepted)}
    assert total == want | {"archive_rows": len({(d["dt"], d["hour"], d["quake_id"]) for d in accepted})}
    hours = defaultdict(list)
    for d in ds:
        hours[d["dt"], d["hour"]].append(d)
    rows = stream_jobs.hourly_route_metrics(spark, data_dir).collect()
    assert len(rows) == len(hours)
    for r in rows:
        want, events = counts(hours[r.dt, r.hour])
        assert r.asDict() == want | {"accepted_events": events, "dt": r.dt, "hour": r.hour}


def test_reports_per_event(spark, case):
    data_dir, ds = case
    per = shown(ds)
    revisions = lambda rows: {d["updated_ms"] for d in rows} - {None}
    first = {r.quake_id: tuple(r)[1:] for r in stream_jobs.event_first_seen(spark, data_dir).collect()}
    want = {}
    for quake_id, rows in per.items():
        at, event = rows[0]["processed_ms"], rows[0]["event_time_ms"]
        want[quake_id] = (at, event, None if event is None else at - event, len(rows), len(revisions(rows)))
    assert first == want
    top = sorted(per.items(), key=lambda x: (-len(x[1]), x[0].encode()))[:10]
    got = sorted(map(tuple, stream_jobs.top_delivered_events(spark, data_dir).collect()))
    magnitudes = [max((d["mag"] for d in rows if d["mag"] is not None), default=None) for _, rows in top]
    assert got == [(k, i, len(rows), len(revisions(rows)), mag) for k, ((i, rows), mag) in enumerate(zip(top, magnitudes, strict=True), 1)]
    copies = Counter((d["quake_id"], d["updated_ms"]) for rows in per.values() for d in rows if d["updated_ms"] is not None)
    assert dict(map(tuple, stream_jobs.duplicate_delivery_rate(spark, data_dir).collect())) == Counter(copies.values())


def test_archive_paths_and_repeated_acknowledgements(spark, case):
    data_dir, _ = case
    want = set()
    for o in table(data_dir, "raw_archive"):
        day, hour = re.search(r"/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/", o["file_path"]), re.search(r"/hour=([0-9]{1,2})/", o["file_path"])
        if day and hour:
            want.add((o["file_path"], day[1], hour[1]))
    assert {tuple(r) for r in curation_jobs.archive_path_partitions(spark, data_dir).collect()} == want
    acks = defaultdict(list)
    for a in table(data_dir, "replay_acks"):
        acks[a["message_id"]].append(a)
    present = {d["message_id"] for d in table(data_dir, "dead_letters")}
    expected = {
        (i, len(a), min(x["acked_ms"] for x in a), max(x["acked_ms"] for x in a), ",".join(sorted({x["action"] for x in a})), i in present)
        for i, a in acks.items() if len(a) > 1
    }
    assert {tuple(r) for r in replay_jobs.repeated_acknowledgements(spark, data_dir).collect()} == expected


def test_curated_history_once_per_revision(spark, case):
    data_dir, _ = case
    history = table(data_dir, "curated_history")
    rest = [c for c in history[0] if c not in ("dt", "hour")]
    order = lambda r: (r["dt"], int(r["hour"]), r["hour"], *[(r[c] is not None, r[c] if r[c] is not None else 0) for c in rest])
    kept = {}
    for row in sorted(history, key=order):
        kept.setdefault((row["quake_id"], row["updated_ms"]), row)
    got = [r.asDict() for r in archive_jobs.curated_history_dedup(spark, data_dir).collect()]
    assert {(r["quake_id"], r["updated_ms"]): r for r in got} == kept and len(got) == len(kept)

    newest = {}
    for row in kept.values():
        rank = (row["updated_ms"] is not None, row["updated_ms"] or 0)
        if row["quake_id"] not in newest or rank > newest[row["quake_id"]][0]:
            newest[row["quake_id"]] = (rank, row)
    networks = defaultdict(list)
    for _, row in newest.values():
        if row["mag"] >= 1:
            networks[row["quake_id"][:2].lower()].append(row["mag"])
    for r in curation_jobs.b_value_by_network(spark, data_dir).collect():
        found = networks.pop(r.network)
        mean = math.fsum(found) / len(found)
        assert r.events == len(found) and math.isclose(r.mean_mag, mean, rel_tol=1e-9)
        assert (r.b_value is None) == (len(found) < 50)
        assert r.b_value is None or math.isclose(r.b_value, math.log10(math.e) / (mean - 0.95), rel_tol=1e-9)
    assert not networks
