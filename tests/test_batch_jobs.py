"""Feed, curation, replay and serving jobs checked against plain-Python brute force."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import duckdb
import pytest

import brute
from seismolake.plans import curation_jobs, replay_jobs


def _table(data_dir: str, name: str) -> list[dict]:
    rel = duckdb.sql(f"SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _loads(text):
    if text is None:
        return None
    try:
        return json.loads(text)
    except ValueError:
        return None


# ---------- feed ----------


def _feed_elements(body):
    doc = _loads(body)
    if not isinstance(doc, dict):
        return None
    feats = doc.get("features")
    if not isinstance(feats, list) or not feats:
        return None
    return feats


# ---------- curation ----------

DT_RE = re.compile(r"/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/")
HOUR_RE = re.compile(r"/hour=([0-9]{1,2})/")


def _flatten_archive(data_dir):
    out = []
    for o in _table(data_dir, "raw_archive"):
        env = _loads(o["body"])
        if not isinstance(env, dict):
            continue
        m1, m2 = DT_RE.search(o["file_path"]), HOUR_RE.search(o["file_path"])
        feature = env.get("feature")
        row = brute.flat(feature if isinstance(feature, dict) else {}, integral=False)
        row.update(file_path=o["file_path"], dt=m1.group(1) if m1 else "", hour=m2.group(1) if m2 else "")
        out.append(row)
    return out


def _clean(rows):
    return [
        r
        for r in rows
        if r["dt"] and r["hour"] and r["quake_id"] not in (None, "")
        and r["mag"] is not None and r["mag"] >= 0
        and r["lat"] is not None and -90 <= r["lat"] <= 90
        and r["lon"] is not None and -180 <= r["lon"] <= 180
    ]


def _secs(ms):
    if ms is None:
        return None
    return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ms // 1000)).strftime("%Y-%m-%d %H:%M:%S")


def test_curate_raw_archive(spark, data_dir):
    groups = defaultdict(list)
    for r in _clean(_flatten_archive(data_dir)):
        groups[(r["quake_id"], r["updated_ms"])].append(r)
    want = {}
    for k, items in groups.items():
        s = min(items, key=lambda r: (r["dt"], int(r["hour"]), r["hour"], r["file_path"]))
        want[k] = (s["mag"], s["place"], s["event_time_ms"], s["lon"], s["lat"], s["depth_km"],
                   _secs(s["event_time_ms"]), _secs(s["updated_ms"]), "batch", s["dt"], s["hour"])
    got = {
        (r.quake_id, r.updated_ms): (r.mag, r.place, r.event_time_ms, r.lon, r.lat, r.depth_km, r.event_time, r.updated_time, r.pipeline_type, r.dt, r.hour)
        for r in curation_jobs.curate_raw_archive(spark, data_dir).collect()
    }
    assert got == want
    counts = {r.rule: (r.removed, r.remaining) for r in curation_jobs.batch_clean(spark, data_dir).collect()}
    flat = _flatten_archive(data_dir)
    assert counts["longitude"][1] == len(_clean(flat))
    assert sum(v[0] for v in counts.values()) + counts["longitude"][1] == len(flat)


def test_curate_incremental_adds_nothing_twice(spark, data_dir):
    stored = {(r["quake_id"], r["updated_ms"]) for r in _table(data_dir, "curated_history")}
    fresh = curation_jobs.curate_incremental(spark, data_dir).collect()
    assert all((r.quake_id, r.updated_ms) not in stored for r in fresh)
    curated = {(r.quake_id, r.updated_ms) for r in curation_jobs.curate_raw_archive(spark, data_dir).collect()}
    assert {(r.quake_id, r.updated_ms) for r in fresh} == {k for k in curated if k not in stored}


def test_second_curation_of_a_table_adds_nothing(spark, data_dir, tmp_path):
    from seismolake.sources import tables, zones

    objects, path = tables.raw_archive(spark, data_dir), str(tmp_path / "curated")
    history = tables.curated_history(spark, data_dir)
    first = curation_jobs.append_new_revisions(objects, history, path).count()
    grown = history.unionByName(zones.read_curated(spark, path))
    assert first > 0 and grown.count() == history.count() + first
    assert curation_jobs.append_new_revisions(objects, grown, path).count() == 0


# ---------- replay ----------


def _pending(data_dir):
    acked = {a["message_id"] for a in _table(data_dir, "replay_acks")}
    out = []
    for m in _table(data_dir, "dead_letters"):
        if m["message_id"] in acked:
            continue
        body = _loads(m["body"])
        parsed = isinstance(body, dict)
        reason = body.get("reason") if parsed else None
        payload = body.get("payload") if parsed else None
        if payload is not None and not isinstance(payload, dict):
            payload = None
        if reason == "low_magnitude_noise":
            action = "skipped"
        elif payload:
            action = "replayed"
        else:
            action = "discarded"
        out.append(dict(m, reason=reason, payload=payload, parsed=parsed, action=action))
    return out


def test_replay_triage_and_republish(spark, data_dir):
    pending = _pending(data_dir)
    got = {r.message_id: (r.reason, r.action) for r in replay_jobs.replay_triage(spark, data_dir).collect()}
    assert got == {p["message_id"]: (p["reason"] if p["reason"] is None or isinstance(p["reason"], str) else json.dumps(p["reason"]), p["action"]) for p in pending}
    rep = {r.message_id: r for r in replay_jobs.replay_republish(spark, data_dir).collect()}
    want = {p["message_id"]: p for p in pending if p["action"] == "replayed"}
    assert set(rep) == set(want)
    for mid, p in want.items():
        r = rep[mid]
        fid = brute._get(p["payload"], "feature", "id")
        assert r.key == (fid if isinstance(fid, str) and fid != "" else "replay")
        env, _ = brute.decode(r.data)
        sent = json.loads(r.payload)
        assert set(sent) == set(p["payload"])
        assert brute._get(sent, "feature", "id") == brute._get(p["payload"], "feature", "id")
        assert env["ingested_at_epoch_ms"] == p["payload"].get("ingested_at_epoch_ms")
    summary = replay_jobs.replay_summary(spark, data_dir).first()
    assert summary.records_replayed == len(want)
    assert summary.records_replayed + summary.records_skipped + summary.records_discarded == len(pending)


def test_capped_take_and_acknowledge(spark, data_dir):
    pending = sorted(_pending(data_dir), key=lambda p: (p["sent_ms"], p["message_id"]))
    took = [r.message_id for r in replay_jobs.dlq_take(spark, data_dir).orderBy("sent_ms", "message_id").collect()]
    assert took == [p["message_id"] for p in pending[:5]]
    left = {r.message_id for r in replay_jobs.dlq_acknowledge(spark, data_dir).collect()}
    assert left == {p["message_id"] for p in pending[5:]}


def test_replay_run_then_nothing_pending(spark, data_dir, tmp_path):
    from seismolake.operators import replay
    from seismolake.sources import tables

    dead, acks = tables.dead_letters(spark, data_dir), tables.replay_acks(spark, data_dir)
    ack_log, log = str(tmp_path / "acks"), str(tmp_path / "log")
    handled = replay_jobs.run_capped(dead, acks, ack_log, log, None, 1)
    assert handled.count() == len(_pending(data_dir))
    assert replay.pending(dead, acks.unionByName(replay_jobs.read_acks(spark, ack_log))).count() == 0
    sent = spark.read.schema(tables.TABLE_COLUMNS["stream_records"]).parquet(log)
    assert sent.select("seq").distinct().count() == handled.where("action = 'replayed'").count()


def test_replay_run_returns_every_pending_message(spark, data_dir):
    got = {r.message_id: (r.action, r.payload is not None) for r in replay_jobs.replay_run(spark, data_dir).collect()}
    assert got == {p["message_id"]: (p["action"], p["action"] == "replayed") for p in _pending(data_dir)}


# ---------- serving ----------

SERVING_RE = re.compile(r"^serving/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/hour=(0|[1-9]|1[0-9]|2[0-3])/[^/]+$")


def _visible(data_dir):
    out = []
    for o in _table(data_dir, "serving_files"):
        m = SERVING_RE.match(o["file_path"])
        if not m:
            continue
        try:
            day = dt.date.fromisoformat(m.group(1))
        except ValueError:
            continue
        if day.isoformat() != m.group(1) or not "2024-01-01" <= m.group(1) <= dt.datetime.now(dt.UTC).date().isoformat():
            continue
        body = _loads(o["body"])
        if not isinstance(body, dict):
            continue
        out.append((m.group(1), m.group(2), body))
    return out
