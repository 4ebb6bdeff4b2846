"""Model jobs, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismolake.operators import history, learn, route
from seismolake.sources import tables


def epicenter_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seismic zones of the newest curated revision of every event."""
    return learn.epicenter_zones(history.newest_revisions(tables.curated_history(spark, data_dir)))


def magnitude_revision_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted final magnitude of every event from its first delivery, with held-out flags."""
    routed = route.route_records(tables.stream_records(spark, data_dir))
    newest = history.newest_revisions(tables.curated_history(spark, data_dir))
    return learn.magnitude_revision_model(routed, newest)
