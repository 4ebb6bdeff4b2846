"""Jobs over the event stream, each a function of (spark, data_dir).

``data_dir`` holds the landed tables (see :mod:`seismolake.sources.tables`).
Jobs with a sink write under a fresh run folder below the session's
checkpoint root and return what they wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake import session
from seismolake.functions import envelope as env
from seismolake.operators import monitor, route, state
from seismolake.sources import tables, zones
from seismolake.streaming import router


def routed(spark: SparkSession, data_dir: str) -> DataFrame:
    return route.route_records(tables.stream_records(spark, data_dir))


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded envelope fields of every distinct record, undecodable ones marked."""
    return route.decoded_view(route.distinct_deliveries(tables.stream_records(spark, data_dir)))


def stream_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checkpointed router over the stream, all its outputs included, and return every delivery's route."""
    folder = session.run_folder(spark, "stream-route")
    sinks = router.RouterSinks(f"{folder}/router")
    router.append_log(tables.stream_records(spark, data_dir), f"{folder}/stream_log")
    router.start_router(spark, f"{folder}/stream_log", sinks).awaitTermination()
    return router.read_deliveries(spark, sinks).select(*route.REPORT_COLUMNS)


def flatten_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return route.flatten_stream(routed(spark, data_dir))


def _dead_letter_table(spark: SparkSession, rows: DataFrame, job: str) -> DataFrame:
    path = f"{session.run_folder(spark, job)}/dead_letters"
    zones.write_keyed(rows, path, batch=0)
    ddl = "reason STRING, quake_id STRING, magnitude DOUBLE, payload STRING, message_id BIGINT, processed_ms BIGINT, raw_data STRING"
    return zones.read_keyed(spark, path, ddl)


def noise_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters for below-floor deliveries, written to the dead-letter table."""
    return _dead_letter_table(spark, route.noise_dead_letters(routed(spark, data_dir)), "noise-dead-letters")


def malformed_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable records quarantined in the dead-letter table, never replayed."""
    return _dead_letter_table(spark, route.malformed_dead_letters(routed(spark, data_dir)), "malformed-dead-letters")


def significant_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for accepted deliveries at or above the threshold, written to the outbox."""
    path = f"{session.run_folder(spark, 'alerts')}/alerts"
    zones.write_keyed(route.significant_alerts(routed(spark, data_dir)), path, batch=0)
    return zones.read_keyed(spark, path, "seq BIGINT, subject STRING, quake_id STRING, magnitude DOUBLE, time STRING")


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.route_counts(routed(spark, data_dir))


def hourly_route_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.hourly_route_metrics(routed(spark, data_dir))


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state per event, written as a keyed snapshot and read back."""
    path = f"{session.run_folder(spark, 'latest-state')}/snapshot"
    zones.write_snapshot(state.latest_state(routed(spark, data_dir)), path)
    return spark.read.schema("quake_id STRING, updated_at BIGINT, payload STRING").parquet(path)


def latest_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream's accepted deliveries into the stored snapshot, as a new snapshot."""
    merged = state.merge_state(tables.quake_state(spark, data_dir), state.latest_state(routed(spark, data_dir)))
    path = f"{session.run_folder(spark, 'state-merge')}/snapshot"
    zones.write_snapshot(merged, path)
    return spark.read.schema("quake_id STRING, updated_at BIGINT, payload STRING").parquet(path)


def hourly_last_write(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.hourly_last_write(routed(spark, data_dir))


def latest_revision_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.latest_revision_state(routed(spark, data_dir))


def stale_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.stale_state_report(routed(spark, data_dir))


def raw_archive_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw zone from the stream and read it back: one envelope per (dt, hour, event)."""
    path = f"{session.run_folder(spark, 'raw-zone')}/raw"
    zones.write_raw_zone(zones.clustered(state.hourly_last_write(routed(spark, data_dir)), "dt", "hour"), path)
    back = zones.read_raw_zone(spark, path)
    quake_id = env.text(env.parse_object("value")["feature"], "$.id")
    return back.select("dt", "hour", quake_id.alias("quake_id"), F.col("value").alias("body"))


def serving_stream_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the serving zone from the stream and read it back through the stream table."""
    folder = session.run_folder(spark, "serving-zone")
    path = f"{folder}/serving"
    rows = state.hourly_last_rows(routed(spark, data_dir)).withColumn("pipeline_type", F.lit("stream"))
    zones.write_serving_zone(zones.clustered(rows, "dt", "hour"), path)
    table = f"seismolake.stream_{folder.rsplit('-', 1)[-1]}"
    zones.create_database(spark, "seismolake")
    zones.create_stream_table(spark, table, path)
    zones.repair_partitions(spark, table)
    return spark.table(table)


def first_alert_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.first_alert_per_event(routed(spark, data_dir))


def threshold_crossing_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.threshold_crossing_revisions(routed(spark, data_dir))


def stream_revision_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.stream_revision_dedup(routed(spark, data_dir))


def event_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.event_first_seen(routed(spark, data_dir))


def top_delivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.top_delivered_events(routed(spark, data_dir))


def duplicate_delivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.duplicate_delivery_rate(routed(spark, data_dir))


def late_deliveries_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.late_deliveries_daily(routed(spark, data_dir))


def delivery_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.delivery_lag_percentiles(routed(spark, data_dir))


def route_latency_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.route_latency_by_network(routed(spark, data_dir))


def approx_distinct_events_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.approx_distinct_events_daily(routed(spark, data_dir))


def magnitude_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.magnitude_quantiles_approx(routed(spark, data_dir))


def stratified_delivery_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.stratified_delivery_sample(tables.stream_records(spark, data_dir))


def delivery_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.delivery_volume_anomalies(tables.stream_records(spark, data_dir))


def feature_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.feature_quality_report(routed(spark, data_dir))


def envelope_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine deliveries that break the envelope schema; pass the rest on unchanged.

    Both lie in one table, the quarantine under ``valid=false``.
    """
    path = f"{session.run_folder(spark, 'envelope-validation')}/deliveries"
    checked = monitor.envelope_violations(routed(spark, data_dir)).select("seq", "key", "data", "processed_ms", "quake_id", "violations")
    checked = checked.withColumn("valid", F.size("violations") == 0)
    checked.write.partitionBy("valid").parquet(path)
    stored = spark.read.schema(checked.schema).parquet(path)
    return stored.where(~F.col("valid")).select("seq", "quake_id", "violations")


def noise_rate_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.noise_rate_by_network(routed(spark, data_dir))


def network_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.network_activity_daily(routed(spark, data_dir))


def delivery_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.delivery_bursts(routed(spark, data_dir))
