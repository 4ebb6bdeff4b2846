"""Curated-history analytics and data-quality reports against brute force."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict

import duckdb
import pytest

import brute
from seismolake.plans import curation_jobs, stream_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _newest(data_dir):
    rel = duckdb.sql(f"SELECT * FROM read_parquet('{data_dir}/curated_history.parquet')")
    cols = rel.columns
    rows = [dict(zip(cols, r)) for r in rel.fetchall()]
    rest = [c for c in cols if c not in ("dt", "hour")]

    def order(r):
        return (r["dt"], int(r["hour"]), r["hour"], *[(r[c] is not None, r[c] if r[c] is not None else 0) for c in rest])

    best = {}
    for r in rows:
        q = r["quake_id"]
        newer = (r["updated_ms"] is not None, r["updated_ms"] or 0)
        if q not in best:
            best[q] = r
            continue
        b = best[q]
        bn = (b["updated_ms"] is not None, b["updated_ms"] or 0)
        if newer > bn or (newer == bn and order(r) < order(b)):
            best[q] = r
    return list(best.values())


def _km(a, b):
    p1, p2 = math.radians(a["lat"]), math.radians(b["lat"])
    dp, dl = p2 - p1, math.radians(b["lon"] - a["lon"])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def test_event_clusters_are_connected_components(spark, data_dir):
    ev = [r for r in _newest(data_dir) if r["event_time_ms"] is not None]
    parent = {r["quake_id"]: r["quake_id"] for r in ev}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(ev):
        for b in ev[i + 1 :]:
            if abs(a["event_time_ms"] - b["event_time_ms"]) <= 86_400_000 and _km(a, b) <= 50.0:
                ra, rb = find(a["quake_id"]), find(b["quake_id"])
                if ra != rb:
                    parent[ra] = rb
    members = defaultdict(list)
    for q in parent:
        members[find(q)].append(q)
    want = {}
    for group in members.values():
        for q in group:
            want[q] = (min(group, key=lambda s: s.encode()), len(group))
    got = {r.quake_id: (r.cluster_id, r.cluster_size) for r in curation_jobs.event_clusters(spark, data_dir).collect()}
    assert got == want


def test_foreshock_counts(spark, data_dir):
    ev = [r for r in _newest(data_dir) if r["event_time_ms"] is not None]
    want = {}
    for m in ev:
        if m["mag"] < 4.5:
            continue
        fs = [
            o for o in ev
            if o["quake_id"] != m["quake_id"]
            and m["event_time_ms"] - 604_800_000 <= o["event_time_ms"] < m["event_time_ms"]
            and _km(m, o) <= 100.0
        ]
        want[m["quake_id"]] = (m["mag"], len(fs), max((o["mag"] for o in fs), default=None))
    got = {r.quake_id: (r.mag, r.foreshocks, r.max_foreshock_mag) for r in curation_jobs.foreshock_counts(spark, data_dir).collect()}
    assert got == want


def test_region_grid_and_histogram(spark, data_dir):
    ev = _newest(data_dir)
    regions = defaultdict(list)
    for r in ev:
        if r["place"] is None:
            continue
        tail = r["place"].rsplit(", ", 1)[-1]
        regions[unicodedata.normalize("NFC", tail).strip().lower()].append(r)
    want = {k: (len(v), max(x["mag"] for x in v), min((x["event_time_ms"] for x in v if x["event_time_ms"] is not None), default=None)) for k, v in regions.items()}
    got = {r.region: (r.events, r.max_mag, r.first_event_ms) for r in curation_jobs.events_by_region(spark, data_dir).collect()}
    assert got == want


def test_revision_history(spark, data_dir):
    rel = duckdb.sql(f"SELECT DISTINCT quake_id, updated_ms FROM read_parquet('{data_dir}/curated_history.parquet') WHERE updated_ms IS NOT NULL")
    per_event = defaultdict(list)
    for q, u in rel.fetchall():
        per_event[q].append(u)
    got = {(r.quake_id, r.updated_ms): r for r in curation_jobs.event_revision_history(spark, data_dir).collect()}
    assert len(got) == sum(len(v) for v in per_event.values())
    for q, ups in per_event.items():
        ups.sort()
        prev = None
        for i, u in enumerate(ups, start=1):
            g = got[(q, u)]
            assert (g.rev_no, g.revisions) == (i, len(ups))
            assert g.prev_mag == prev
            prev = g.mag


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def test_envelope_validation_codes(spark, data_dir):
    want = {}
    for d in brute.deliveries(data_dir):
        codes = []
        if not d["ok"]:
            codes = ["undecodable"]
        elif not isinstance(d["feature"], dict):
            codes = ["no_feature"]
        else:
            f = d["feature"]
            props = f.get("properties") if isinstance(f.get("properties"), dict) else {}
            if d["quake_id"] in (None, ""):
                codes.append("no_id")
            mag = props.get("mag")
            if mag is None:
                codes.append("mag_missing")
            elif not (_is_num(mag) and math.isfinite(mag)):
                codes.append("mag_not_number")
            geom = f.get("geometry")
            if geom is None:
                codes.append("no_geometry")
            else:
                coords = geom.get("coordinates") if isinstance(geom, dict) else None
                coords = coords if isinstance(coords, list) else []
                if len(coords) < 3:
                    codes.append("short_coordinates")
                if len(coords) > 0 and not (_is_num(coords[0]) and -180 <= coords[0] <= 180):
                    codes.append("lon_range")
                if len(coords) > 1 and not (_is_num(coords[1]) and -90 <= coords[1] <= 90):
                    codes.append("lat_range")
            if props.get("updated") is None:
                codes.append("updated_missing")
        if codes:
            want[d["seq"]] = codes
    got = {r.seq: list(r.violations) for r in stream_jobs.envelope_validation(spark, data_dir).collect()}
    assert got == want
