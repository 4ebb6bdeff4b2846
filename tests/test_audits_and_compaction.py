"""Audits against plain Python over all records, and the compacted archive against the objects it holds."""

from __future__ import annotations

import json
import math
import os

import duckdb
import pytest

import brute
from seismolake import session
from seismolake.plans import archive_jobs, audit_jobs, curation_jobs
from seismolake.operators import curate
from seismolake.sources import tables


def rows_of(data_dir: str, table: str, columns: str = "*") -> list[tuple]:
    return duckdb.sql(f"SELECT {columns} FROM '{data_dir}/{table}.parquet'").fetchall()


def clean(row: dict) -> bool:
    mag, lat, lon = row["mag"], row["lat"], row["lon"]
    return mag is not None and mag >= 0 and lat is not None and abs(lat) <= 90 and lon is not None and abs(lon) <= 180


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_revision_has_the_fate_its_records_tell(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    delivered, winners, shown = {}, {}, set()
    for d in brute.deliveries(data_dir):
        if d["quake_id"] and d["updated_ms"] is not None:
            delivered.setdefault((d["quake_id"], d["updated_ms"]), []).append(d)
        if d["route"] == "accepted":
            key = (d["dt"], d["hour"], d["quake_id"])
            if key not in winners or (d["processed_ms"], d["seq"]) > (winners[key]["processed_ms"], winners[key]["seq"]):
                winners[key] = d
    for (body,) in rows_of(data_dir, "feed_polls", "body"):
        try:
            features = json.loads(body)["features"]
        except (TypeError, ValueError, KeyError):
            continue
        for feature in features or []:
            flat = brute.flat(feature if isinstance(feature, dict) else {}, integral=True)
            if flat["quake_id"] and flat["updated_ms"] is not None:
                shown.add((flat["quake_id"], flat["updated_ms"]))
    kept = {d["seq"] for d in winners.values()}
    curated = set(rows_of(data_dir, "curated_history", "quake_id, updated_ms"))
    archived = {(r.quake_id, r.updated_ms) for r in curate.clean(curation_jobs.flatten_batch(spark, data_dir)).collect()}

    def fate(key):
        found = delivered.get(key, [])
        last = [d for d in found if d["seq"] in kept]
        tests = [
            (key in curated, "curated"), (key in archived, "uncurated"), (not found, "undelivered"),
            (all(d["route"] == "dead" for d in found), "noise"), (not last, "overwritten"), (not any(map(clean, last)), "unclean"),
        ]
        return next((name for holds, name in tests if holds), "lost")

    rows = audit_jobs.revision_accounting(spark, data_dir).collect()
    got = {(r.quake_id, r.updated_ms): (r.deliveries, r.fate) for r in rows}
    assert len(got) == len(rows)
    assert got == {key: (len(delivered.get(key, [])), fate(key)) for key in shown | set(delivered)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_are_judged_by_the_final_magnitude(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    first, final = {}, {}
    for d in sorted((d for d in brute.deliveries(data_dir) if d["alert"]), key=lambda d: (d["processed_ms"], d["seq"])):
        first.setdefault(d["quake_id"], (d["processed_ms"], d["mag"]))
    for r in curation_jobs.history.newest_revisions(tables.curated_history(spark, data_dir)).select("quake_id", "mag").collect():
        final[r.quake_id] = r.mag
    want = {}
    for quake_id in set(first) | {i for i, mag in final.items() if mag >= 4.5}:
        mag = final.get(quake_id)
        outcome = "open" if mag is None else "confirmed" if mag >= 4.5 and not math.isnan(mag) else "overstated"
        want[quake_id] = (*first.get(quake_id, (None, None)), mag, outcome if quake_id in first else "missed")
    got = {r.quake_id: tuple(r)[1:] for r in audit_jobs.alert_audit(spark, data_dir).collect()}
    assert got == want and len({v[-1] for v in want.values()}) >= 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_compacted_archive_holds_every_object(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    root = f"{session.run_folder(spark, 'compaction-test')}/archive"
    objects = tables.raw_archive(spark, data_dir)
    archive_jobs.compact_archive(spark, objects, root)
    zone, outside = archive_jobs.read_compacted(spark, root)
    stored = [(r.file_path, r.body, r.modified_at) for part in (zone, outside) for r in part.collect()]
    assert sorted(stored) == sorted((r.file_path, r.body, r.modified_at) for r in objects.collect())
    places = {(r.file_path, r.dt, r.hour) for r in zone.collect()}
    assert places == {tuple(r) for r in curation_jobs.archive_path_partitions(spark, data_dir).collect()}
    again = sorted(map(tuple, curate.curate(zone).collect()), key=str)
    assert again == sorted(map(tuple, curate.curate(objects).collect()), key=str)


def test_failed_compaction_leaves_the_old_zone_and_files_follow_volume(spark, monkeypatch):
    root = f"{session.run_folder(spark, 'compaction-test')}/archive"
    ddl = "file_path STRING, body STRING, modified_at TIMESTAMP"
    rows = [(f"raw/dt=2026-03-0{1 + i % 2}/hour={'05' if i % 3 else '5'}/e{i}.json", "{ cut\r\n é", None) for i in range(600)]
    rows += [("raw/other.json", "{}", None), ("raw/dt=2026-03-01/x.json", None, None)]
    objects = spark.createDataFrame(rows, ddl).repartition(8)
    archive_jobs.compact_archive(spark, objects, root)
    before = sorted(map(str, archive_jobs.read_compacted(spark, root)[0].collect()))
    assert len(before) == 600

    def files():
        zone = archive_jobs.read_compacted(spark, root)[0].inputFiles()
        return len({os.path.dirname(f) for f in zone}), len(zone)

    assert files() == (4, 4)

    def fail(self, path, label=""):
        raise RuntimeError("made-up failure before the switch")

    with monkeypatch.context() as patch:
        patch.setattr(archive_jobs.Versions, "publish", fail)
        with pytest.raises(RuntimeError, match="made-up failure"):
            archive_jobs.compact_archive(spark, objects.limit(5), root)
    assert sorted(map(str, archive_jobs.read_compacted(spark, root)[0].collect())) == before
    archive_jobs.compact_archive(spark, objects, root, file_bytes=1000)  # more volume than one file holds
    assert sorted(map(str, archive_jobs.read_compacted(spark, root)[0].collect())) == before
    assert files()[1] > 4


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gaps_lie_between_successful_polls(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    polls = {}
    for feed, at, body in rows_of(data_dir, "feed_polls", "feed, epoch_ms(polled_at), body"):
        try:
            document = json.loads(body)
        except (TypeError, ValueError):
            document = None
        polls.setdefault(feed, []).append((at, isinstance(document, dict) and isinstance(document.get("features"), list)))
    events = rows_of(data_dir, "curated_history", "DISTINCT quake_id, event_time_ms")
    want = set()
    for feed, found in polls.items():
        good = sorted(at for at, ok in found if ok)
        for a, b in zip(good, good[1:]):
            if b - a > 3_600_000:
                known = {i for i, t in events if i.startswith(feed) and t is not None and a < t < b - 3_600_000}
                want.add((feed, a, b - 3_600_000, sum(a < at < b for at, ok in found if not ok), len(known)))
    rows = audit_jobs.feed_coverage_gaps(spark, data_dir).collect()
    got = {(r.feed, round(r.gap_start.timestamp() * 1000), round(r.gap_end.timestamp() * 1000), r.failed_polls, r.known_events) for r in rows}
    assert got == want and len(rows) == len(want) > 0
