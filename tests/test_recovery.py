"""Recovered revisions and merged events against plain Python over all stores."""

from __future__ import annotations

import json

import duckdb
import pytest

import brute
from seismolake.operators import recover
from seismolake.plans import curation_jobs, recovery_jobs
from seismolake.sources import tables


def loads(text: str):
    try:
        found = json.loads(text)
    except (TypeError, ValueError):
        return None
    return found if isinstance(found, dict) else None


def clean(row: dict) -> bool:
    mag, lat, lon = row["mag"], row["lat"], row["lon"]
    return bool(row["quake_id"]) and mag is not None and mag >= 0 and lat is not None and abs(lat) <= 90 and lon is not None and abs(lon) <= 180


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_missing_revisions_come_from_the_first_store_that_holds_them(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"

    def rows(table, columns):
        return duckdb.sql(f"SELECT {columns} FROM '{data_dir}/{table}.parquet'").fetchall()

    held = [(1, d["processed_ms"], (d["seq"],), d["feature"]) for d in brute.deliveries(data_dir) if d["ok"]]
    for key, ms, body in rows("dead_letters", "message_id, sent_ms, body"):
        payload = (loads(body) or {}).get("payload")
        held.append((2, ms, (key,), payload.get("feature") if isinstance(payload, dict) else None))
    held += [(3, ms, (key,), (loads(payload) or {}).get("feature")) for key, ms, payload in rows("quake_state", "quake_id, updated_at, payload")]
    for key, ms, body in rows("feed_polls", "poll_id, epoch_ms(polled_at), body"):
        elements = (loads(body) or {}).get("features")
        held += [(4, ms, (key, pos), element) for pos, element in enumerate(elements if isinstance(elements, list) else [])]
    found = {}

    def offer(key, order, source):
        if key not in found or order < found[key][0]:
            found[key] = (order, source)

    for r in curation_jobs.flatten_batch(spark, data_dir).collect():
        if r.dt and r.hour and clean(r.asDict()):
            offer((r.quake_id, r.updated_ms), (r.dt, int(r.hour), 0, (r.file_path,)), "archive")
    for rank, ms, key, feature in held:
        flat = brute.flat(feature if isinstance(feature, dict) else {}, integral=False)
        if clean(flat):
            at = brute.utc(ms)
            offer((flat["quake_id"], flat["updated_ms"]), (at.strftime("%Y-%m-%d"), at.hour, rank, key), recover.SOURCES[rank])
    stored = set(rows("curated_history", "quake_id, updated_ms"))
    want = {key: (order[0], order[1], source) for key, (order, source) in found.items() if key not in stored}
    got = recovery_jobs.history_recovery(spark, data_dir)
    out = got.collect()
    assert {(r.quake_id, r.updated_ms): (r.dt, int(r.hour), r.source) for r in out} == want and len(out) == len(want) > 0
    grown = tables.curated_history(spark, data_dir).unionByName(got.drop("source"))
    assert recover.curate.new_revisions(got, grown).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_events_join_all_ids_that_deliveries_name(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    accepted = [d for d in brute.deliveries(data_dir) if d["route"] == "accepted" and d["quake_id"].strip()]
    parent = {}

    def root(i):
        parent.setdefault(i, i)
        while parent[i] != i:
            i = parent[i]
        return i

    for d in accepted:
        properties = d["feature"].get("properties") if isinstance(d["feature"], dict) else None
        named = properties.get("ids") if isinstance(properties, dict) else None
        for i in [d["quake_id"], *(named.split(",") if isinstance(named, str) else [])]:
            if i.strip():
                parent[root(i)] = root(d["quake_id"])
    groups = {}
    for i in parent:
        groups.setdefault(root(i), set()).add(i)
    want = set()
    for name, ids in groups.items():
        mine = [d for d in accepted if root(d["quake_id"]) == name]
        top = max(mine, key=lambda d: (d["updated_ms"] is not None, d["updated_ms"] or 0, d["processed_ms"], d["seq"]))
        want.add((top["quake_id"], top["updated_ms"], top["mag"], tuple(sorted(ids, key=str.encode)), len({d["quake_id"] for d in mine}), len(mine)))
    rows = recovery_jobs.merged_catalogue(spark, data_dir).collect()
    assert {(r.quake_id, r.updated_ms, r.mag, tuple(r.ids), r.reported_ids, r.deliveries) for r in rows} == want
    assert len(rows) == len(want) < len(parent)
