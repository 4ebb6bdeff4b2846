"""Storage zones, tables and the catalog.

* raw zone: one text line per (dt, hour, event), the winning envelope;
* serving zone: flat JSON rows under the same dt/hour folders, with nulls kept;
* curated table: Parquet partitioned by dt and hour;
* keyed tables (state snapshots, dead letters, alerts, acknowledgements).

Hour-partitioned zones are written with dynamic partition overwrite, so a
write replaces exactly the hours it touches and a rerun of the same write
leaves the same rows. Every folder is given by the caller.

Before a partitioned write, rows that do not yet lie together by hour are
rebalanced on the partition columns: each hour is gathered into few files, and adaptive execution
splits an hour that holds far more rows than the others across several
write tasks instead of leaving it to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.operators import curate, serve


#: Ends each envelope in the raw zone; unlike a line break it cannot occur in JSON text.
RECORD_END = "\x1e"

#: Codec of Parquet tables that keep whole envelopes, about half as large with it as with the default one.
TEXT_CODEC = "zstd"

#: Spark's folder name for a null partition value.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def clustered(df: DataFrame, *cols: str) -> DataFrame:
    """Rows gathered by ``cols`` for a partitioned write, skewed values split by adaptive execution."""
    return df.hint("rebalance", *cols)


def _overwrite_hours(df: DataFrame):
    return df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt", "hour")


def write_raw_zone(rows: DataFrame, path: str) -> None:
    """Write (dt, hour, payload) rows as text records under dt=/hour= folders, replacing touched hours.

    Rows are written where they are: each task that holds some of an hour adds a file to it.
    """
    out = rows.select(F.col("payload").alias("value"), "dt", "hour")
    _overwrite_hours(out).option("lineSep", RECORD_END).text(path)


def read_raw_zone(spark: SparkSession, path: str) -> DataFrame:
    """Raw zone lines with dt and hour taken from the folders as text."""
    return spark.read.schema("value STRING, dt STRING, hour STRING").option("lineSep", RECORD_END).text(path)


def write_serving_zone(rows: DataFrame, path: str) -> None:
    """Write flat serving rows as JSON (null fields written out) under dt=/hour= folders, as :func:`write_raw_zone` does."""
    _overwrite_hours(rows.select(*serve.STREAM_TABLE_COLUMNS)).option("ignoreNullFields", "false").json(path)


def create_database(spark: SparkSession, db: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")


def create_stream_table(spark: SparkSession, table: str, path: str) -> None:
    """External JSON table over the serving zone, partitioned by dt and hour (both text)."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({serve.STREAM_TABLE_DDL}) "
        f"USING JSON PARTITIONED BY (dt, hour) LOCATION '{path}'"
    )


def create_curated_table(spark: SparkSession, table: str, path: str) -> None:
    """External Parquet table over the curated folder, partitioned by dt and hour (both text)."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({curate.CURATED_DDL}) "
        f"USING PARQUET PARTITIONED BY (dt, hour) LOCATION '{path}'"
    )


def repair_partitions(spark: SparkSession, table: str) -> None:
    """Register the partition folders present now; until then a new folder is invisible."""
    spark.sql(f"MSCK REPAIR TABLE {table}")


def register_written(spark: SparkSession, table: str, partitions: list[dict[str, str]]) -> None:
    """Register just these partitions, without listing the table's folders."""
    if partitions:
        specs = " ".join("PARTITION (" + ", ".join(f"{c} = '{v}'" for c, v in p.items()) + ")" for p in partitions)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {specs}")


def append_curated(rows: DataFrame, path: str) -> None:
    """Append curated rows as Parquet, one write task per touched partition."""
    out = rows.select(*curate.CURATED_COLUMNS).transform(clustered, "dt", "hour")
    out.write.mode("append").partitionBy("dt", "hour").parquet(path)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(curate.CURATED_DDL).parquet(path).select(*curate.CURATED_COLUMNS)


def replace_curated(rows: DataFrame, path: str) -> None:
    """Write a complete curated history to a new folder (readers switch to it afterwards)."""
    out = rows.select(*curate.CURATED_COLUMNS).transform(clustered, "dt", "hour")
    out.write.mode("errorifexists").partitionBy("dt", "hour").parquet(path)


def write_keyed(df: DataFrame, path: str, batch: int | str) -> None:
    """Write one batch of an append-only table under batch=<id>; a rerun replaces itself."""
    out = df.withColumn("batch", F.lit(str(batch)))
    out.write.mode("overwrite").option("compression", TEXT_CODEC).option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def read_keyed(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return spark.read.schema(f"{ddl}, batch STRING").parquet(path).drop("batch")


def write_hourly_batch(df: DataFrame, path: str, batch: int | str, gathered: bool = False) -> None:
    """Write one batch of an hour-partitioned log under dt=/hour=/batch=; a rerun replaces itself.

    ``gathered`` rows already lie together by hour.
    """
    out = (df if gathered else clustered(df, "dt", "hour")).withColumn("batch", F.lit(str(batch)))
    out.write.mode("overwrite").option("compression", TEXT_CODEC).option("partitionOverwriteMode", "dynamic").partitionBy("dt", "hour", "batch").parquet(path)


def read_hourly_batches(
    spark: SparkSession, path: str, ddl: str, hours: list[tuple[str | None, str | None]]
) -> DataFrame:
    """All batches of the given (dt, hour) folders of an hour-partitioned log, with ``batch``.

    ``ddl`` declares the data columns and dt, hour. Only the named folders,
    which must exist, are listed.
    """
    folders = [f"{path}/dt={d or NULL_FOLDER}/hour={h or NULL_FOLDER}" for d, h in hours]
    return spark.read.schema(f"{ddl}, batch STRING").option("basePath", path).parquet(*folders)


def write_daily_batch(df: DataFrame, path: str, batch: int | str) -> None:
    """Write one batch of a table under dt=/batch=, its hours side by side in the files; a rerun replaces itself."""
    out = df.withColumn("batch", F.lit(str(batch))).transform(clustered, "dt").sortWithinPartitions("dt", "hour")
    out.write.mode("overwrite").option("compression", TEXT_CODEC).option("partitionOverwriteMode", "dynamic").partitionBy("dt", "batch").parquet(path)


def read_daily_batches(spark: SparkSession, path: str, ddl: str, batches: set[tuple[str | None, int]]) -> DataFrame:
    """The given (dt, batch) folders, which must exist; no other is listed."""
    folders = [f"{path}/dt={d or NULL_FOLDER}/batch={b}" for d, b in sorted(batches, key=str)]
    return spark.read.schema(f"{ddl}, batch STRING").option("basePath", path).parquet(*folders)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a state snapshot to its own new folder; an existing snapshot is never rewritten."""
    df.write.mode("errorifexists").parquet(path)
