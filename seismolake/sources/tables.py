"""Readers for the landed Parquet tables the jobs consume.

Each table is one Parquet dataset named ``<name>.parquet`` under a data
folder. Columns are declared, so a reader fails fast on a changed layout
and Parquet scans prune to the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_COLUMNS: dict[str, str] = {
    "stream_records": "seq BIGINT, key STRING, data STRING, processed_ms BIGINT",
    "feed_polls": "poll_id BIGINT, polled_at TIMESTAMP, feed STRING, body STRING",
    "dead_letters": "message_id BIGINT, sent_ms BIGINT, receive_count INT, body STRING",
    "replay_acks": "message_id BIGINT, acked_ms BIGINT, action STRING",
    "raw_archive": "file_path STRING, body STRING, modified_at TIMESTAMP",
    "serving_files": "file_path STRING, body STRING, modified_at TIMESTAMP",
    "curated_history": (
        "quake_id STRING, mag DOUBLE, place STRING, title STRING, event_time_ms BIGINT, "
        "updated_ms BIGINT, lon DOUBLE, lat DOUBLE, depth_km DOUBLE, event_time STRING, "
        "updated_time STRING, pipeline_type STRING, dt STRING, hour STRING"
    ),
    "quake_state": "quake_id STRING, updated_at BIGINT, payload STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared columns.

    JSON that repeats a key keeps its last value in this session; otherwise
    one such feature would make its whole document unreadable.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark.read.schema(TABLE_COLUMNS[name]).parquet(table_path(data_dir, name))


def stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stream_records")


def feed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "feed_polls")


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "dead_letters")


def replay_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "replay_acks")


def raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "raw_archive")


def serving_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "serving_files")


def curated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "curated_history")


def quake_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "quake_state")
