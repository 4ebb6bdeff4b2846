"""Jobs that put revisions and events together from several stores, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismolake import session
from seismolake.operators import recover, route
from seismolake.sources import tables, zones


def history_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every clean revision that the curated history lacks and another store holds; return those rows."""
    held = recover.held_revisions(
        tables.raw_archive(spark, data_dir),
        tables.stream_records(spark, data_dir),
        tables.dead_letters(spark, data_dir),
        tables.quake_state(spark, data_dir),
        tables.feed_polls(spark, data_dir),
    )
    missing = recover.missing_revisions(held, tables.curated_history(spark, data_dir)).checkpoint(eager=True)
    zones.append_curated(missing, f"{session.run_folder(spark, 'history-recovery')}/curated")
    return missing


def merged_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry per earthquake, whatever ids the feed reported it under."""
    return recover.merged_events(route.route_records(tables.stream_records(spark, data_dir)))
