"""Learned views: held-out accuracy of the magnitude model, nearest-centre zones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from seismolake.plans import model_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _km(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2 - lon1)
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def test_magnitude_model_beats_first_magnitude_on_held_out_events(spark, data_dir):
    scored = model_jobs.magnitude_revision_model(spark, data_dir)
    rows = scored.collect()
    assert len({r.quake_id for r in rows}) == len(rows)
    held = [r for r in rows if r.held_out]
    assert 0.1 < len(held) / len(rows) < 0.3
    assert all(r.predicted_mag is not None and math.isfinite(r.predicted_mag) for r in rows)

    def rmse(pred):
        return math.sqrt(sum((pred(r) - r.final_mag) ** 2 for r in held) / len(held))

    assert rmse(lambda r: r.predicted_mag) < rmse(lambda r: r.first_mag)


def test_epicenter_zones_assign_every_event_to_its_nearest_centre(spark, data_dir):
    zones = model_jobs.epicenter_zones(spark, data_dir).collect()
    assert len({r.quake_id for r in zones}) == len(zones)
    centres = {r.zone: (r.center_lat, r.center_lon) for r in zones}
    assert len(centres) <= 8
    for r in zones:
        own = _km(r.lat, r.lon, *centres[r.zone])
        assert own == pytest.approx(r.distance_km, abs=1e-6)
        assert own <= min(_km(r.lat, r.lon, *c) for c in centres.values()) + 1e-6


def test_epicenter_zones_cover_every_located_event(spark, data_dir):
    from seismolake.operators import history
    from seismolake.sources import tables

    newest = history.newest_revisions(tables.curated_history(spark, data_dir))
    located = newest.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("quake_id")
    zoned = model_jobs.epicenter_zones(spark, data_dir).select("quake_id")
    assert located.exceptAll(zoned).count() == 0 and zoned.exceptAll(located).count() == 0
