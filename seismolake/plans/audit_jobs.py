"""Audits over several landed tables, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismolake.operators import audit, history, ingest, monitor, route
from seismolake.sources import tables


def revision_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every revision that the feed or the stream showed has ended: curated, or what kept it out."""
    features = ingest.feature_columns(tables.feed_polls(spark, data_dir))
    routed = route.route_records(tables.stream_records(spark, data_dir))
    return audit.revision_fates(features, routed, tables.raw_archive(spark, data_dir), tables.curated_history(spark, data_dir))


def alert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts judged by the curated magnitudes, and significant events that raised none."""
    routed = route.route_records(tables.stream_records(spark, data_dir))
    return audit.alert_outcomes(monitor.first_alert_per_event(routed), history.newest_revisions(tables.curated_history(spark, data_dir)))


def feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of time that no successful poll of a feed covered."""
    polls = ingest.readable_polls(tables.feed_polls(spark, data_dir))
    return audit.coverage_gaps(polls, tables.curated_history(spark, data_dir))
