"""Curation jobs over the raw archive and the curated history, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismolake import session
from seismolake.operators import curate, history, inventory, serve
from seismolake.sources import tables, zones

CATALOG_DB = "seismolake"


def _table_name(folder: str, stem: str) -> str:
    return f"{CATALOG_DB}.{stem}_{folder.rsplit('-', 1)[-1]}"


def archive_path_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.archive_path_partitions(tables.raw_archive(spark, data_dir))


def flatten_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.flatten_batch(tables.raw_archive(spark, data_dir))


def batch_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.clean_report(curate.flatten_batch(tables.raw_archive(spark, data_dir)))


def dedup_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = curate.clean(curate.flatten_batch(tables.raw_archive(spark, data_dir)))
    return curate.dedup_revisions(cleaned).select("file_path", "quake_id", "updated_ms", "dt", "hour", "copies")


def enrich_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.enrich(tables.curated_history(spark, data_dir)).select(*curate.CURATED_COLUMNS)


def register_curated(spark: SparkSession, folder: str, path: str) -> str:
    """Create the database and the external curated table if absent, then register its partitions."""
    table = _table_name(folder, "curated")
    zones.create_database(spark, CATALOG_DB)
    zones.create_curated_table(spark, table, path)
    zones.repair_partitions(spark, table)
    return table


def curate_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the raw archive, append it to a partitioned Parquet table, register the partitions."""
    folder = session.run_folder(spark, "curate")
    path = f"{folder}/curated"
    zones.append_curated(curate.curate(tables.raw_archive(spark, data_dir)), path)
    return spark.table(register_curated(spark, folder, path))


def curate_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to the curated history only revisions it does not hold yet; return the appended rows.

    The landed history stays where it is; the run's own table holds the
    appended rows.
    """
    folder = session.run_folder(spark, "curate-incremental")
    path = f"{folder}/curated"
    fresh = append_new_revisions(tables.raw_archive(spark, data_dir), tables.curated_history(spark, data_dir), path)
    register_curated(spark, folder, path)
    return fresh


def append_new_revisions(objects: DataFrame, stored: DataFrame, path: str) -> DataFrame:
    """Curate ``objects``, append the revisions that ``stored`` lacks under ``path``, return them.

    Only the two key columns of ``stored`` are read and only new rows are
    written. When ``stored`` covers what earlier runs put under ``path``, a
    second run adds nothing.
    """
    fresh = curate.new_revisions(curate.curate(objects), stored).checkpoint(eager=True)
    zones.append_curated(fresh, path)
    return fresh


def curated_partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay the curated history out as a partitioned table, register it, and count per partition."""
    folder = session.run_folder(spark, "curated-inventory")
    path = f"{folder}/curated"
    zones.append_curated(tables.curated_history(spark, data_dir), path)
    return serve.curated_partition_counts(spark.table(register_curated(spark, folder, path)))


def raw_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.field_inventory(tables.raw_archive(spark, data_dir))


def _newest(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.newest_revisions(tables.curated_history(spark, data_dir))


def seismicity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.seismicity_grid(_newest(spark, data_dir))


def b_value_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.b_value_by_network(_newest(spark, data_dir))


def magnitude_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.magnitude_histogram(_newest(spark, data_dir))


def events_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.events_by_region(_newest(spark, data_dir))


def event_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.revision_history(tables.curated_history(spark, data_dir))


def foreshock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.foreshock_counts(_newest(spark, data_dir))


def event_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.event_clusters(_newest(spark, data_dir))


def state_curated_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return serve.state_curated_drift(tables.quake_state(spark, data_dir), tables.curated_history(spark, data_dir))


def zone_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return serve.zone_consistency(tables.raw_archive(spark, data_dir), tables.serving_files(spark, data_dir))

