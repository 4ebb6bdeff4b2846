"""Space-time clustering and connected components on small hand-built inputs.

The events below are made up for the test: a long chain that needs many
hops, a dense swarm in one spot, pairs exactly at and just past the
distance and time limits, events without a location and a lone event.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from seismolake.operators import history

DAY = 86_400_000
T0 = 1_767_225_600_000


def _km(a, b):
    p1, p2 = math.radians(a[1]), math.radians(b[1])
    dp, dl = p2 - p1, math.radians(b[2] - a[2])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def _brute(rows, radius_km=50.0, window_ms=DAY):
    timed = [r for r in rows if r[3] is not None]
    parent = {r[0]: r[0] for r in timed}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    located = [r for r in timed if r[1] is not None and r[2] is not None]
    for i, a in enumerate(located):
        for b in located[i + 1 :]:
            if abs(a[3] - b[3]) <= window_ms and _km(a, b) <= radius_km:
                parent[find(a[0])] = find(b[0])
    members = defaultdict(list)
    for q in parent:
        members[find(q)].append(q)
    want = {}
    for group in members.values():
        for q in group:
            want[q] = (min(group, key=lambda s: s.encode()), len(group))
    return want


def _events():
    rows = []
    # A chain of 60 events 0.4 degrees of latitude (about 44 km) and 20 hours apart.
    for i in range(60):
        rows.append((f"ch{i:03d}", -30.0 + 0.4 * i, 140.0, T0 + i * 20 * 3_600_000))
    # A dense swarm: 300 events within a few km and a few hours.
    for i in range(300):
        rows.append((f"sw{i:03d}", 35.0 + (i % 17) * 0.002, -117.0 + (i % 13) * 0.002, T0 + (i % 29) * 600_000))
    # Same place, exactly one day apart (linked) and one day plus 1 ms (not linked).
    rows += [("tA", 10.0, 10.0, T0), ("tB", 10.0, 10.0, T0 + DAY), ("tC", 10.0, 10.0, T0 + 3 * DAY + 1)]
    rows += [("tD", 10.0, 10.0, T0 + 4 * DAY + 2)]
    # Same time, just inside and just outside 50 km apart along a meridian.
    deg = 50.0 / (math.pi * 6371.0 / 180.0)
    rows += [("dA", 0.0, 50.0, T0), ("dB", deg - 1e-7, 50.0, T0), ("dC", -deg - 1e-4, 50.0, T0)]
    # Across the date line and near a pole.
    rows += [("wA", 5.0, 179.9, T0), ("wB", 5.0, -179.9, T0 + 1000)]
    rows += [("pA", 89.9, 0.0, T0), ("pB", 89.9, 180.0, T0 + 5)]
    # No location, no time, and a lone event.
    rows += [("nA", None, 20.0, T0), ("nB", 20.0, None, T0), ("nC", 20.0, 20.0, None), ("zz", -60.0, -60.0, T0)]
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "quake_id string, lat double, lon double, event_time_ms long")


def test_clusters_match_brute_force(spark):
    rows = _events()
    got = {r.quake_id: (r.cluster_id, r.cluster_size) for r in history.event_clusters(_frame(spark, rows)).collect()}
    want = _brute(rows)
    assert got == want
    assert got["ch059"] == ("ch000", 60)
    assert got["sw123"] == ("sw000", 300)
    assert got["tB"] == ("tA", 2) and got["tC"] == ("tC", 1)
    assert got["dB"] == ("dA", 2) and got["dC"] == ("dC", 1)
    assert got["wB"] == ("wA", 2) and got["pB"] == ("pA", 2)
    assert got["nA"] == ("nA", 1) and "nC" not in got


def test_connected_components_on_a_path_and_a_star(spark):
    # A path 0-1-...-199 and a star centred on 500 with 50 leaves.
    path = [(f"v{i:04d}", f"v{i + 1:04d}") for i in range(199)]
    star = [("v0500", f"v{600 + i:04d}") for i in range(50)]
    ids = sorted({v for e in path + star for v in e} | {"v9999"})
    vertices = spark.createDataFrame([(v,) for v in ids], "id string")
    edges = spark.createDataFrame(path + star, "a string, b string")
    got = {r.id: r.label for r in history.connected_components(vertices, edges).collect()}
    assert {got[f"v{i:04d}"] for i in range(200)} == {"v0000"}
    assert {got[f"v{600 + i:04d}"] for i in range(50)} | {got["v0500"]} == {"v0500"}
    assert got["v9999"] == "v9999"
    assert len(got) == len(ids)


def test_cell_links_do_not_pair_events(spark):
    rows = _events()
    newest = _frame(spark, rows)
    pts, cells = history.clique_cells(newest, 50.0, DAY)
    links = history.cell_links(pts, cells, 50.0, DAY)
    assert links.count() <= cells.count() * 81
    swarm = cells.where(F.col("gid").startswith("sw"))
    assert swarm.agg(F.sum("n")).first()[0] == 300
