"""The state's daily cycles against a plain replay of all deliveries, and its folding of changes."""

from __future__ import annotations

import json

import duckdb
import pytest

import brute
from seismolake.operators import route
from seismolake.plans import state_jobs, stream_jobs
from seismolake.sources import tables


def replayed(data_dir: str) -> dict:
    """(dt, quake_id) -> (change, updated_at, updated_ms, previous_updated_ms), one delivery at a time."""
    stored = {}
    for quake_id, payload in duckdb.sql(f"SELECT quake_id, payload FROM '{data_dir}/quake_state.parquet'").fetchall():
        envelope = json.loads(payload)
        stored[quake_id] = brute.as_integral(((envelope.get("feature") or {}).get("properties") or {}).get("updated"))
    last = {}
    for d in sorted(brute.deliveries(data_dir), key=lambda d: (d["processed_ms"], d["seq"])):
        if d["route"] == "accepted":
            last[d["dt"], d["quake_id"]] = (d["processed_ms"], d["updated_ms"])
    out = {}
    for (dt, quake_id), (at, updated) in sorted(last.items(), key=lambda x: x[0][0]):
        before, now = ((u is not None, u or 0) for u in (stored.get(quake_id), updated))
        change = "new" if quake_id not in stored else "newer" if now > before else "same" if now == before else "older"
        out[dt, quake_id] = (change, at, updated, stored.get(quake_id))
        stored[quake_id] = updated
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_change_feed_replays_every_day(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = state_jobs.state_change_feed(spark, data_dir).collect()
    got = {(r.dt, r.quake_id): (r.change, r.updated_at, r.updated_ms, r.previous_updated_ms) for r in rows}
    want = replayed(data_dir)
    assert len(got) == len(rows) and got == want
    assert len({change for change, *_ in want.values()}) >= 3
    followed = {tuple(r) for r in tables.quake_state(spark, data_dir).collect()}
    followed = {quake_id: (at, payload) for quake_id, at, payload in followed}
    for r in sorted(rows, key=lambda r: r.dt):
        followed[r.quake_id] = (r.updated_at, r.payload)
    assert {(k, *v) for k, v in followed.items()} == {tuple(r) for r in stream_jobs.latest_state_merge(spark, data_dir).collect()}
