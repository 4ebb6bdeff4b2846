"""Compaction: many small stored objects, or repeated rows, rewritten as a new version of their table.

Readers switch to a version when it is complete (see
:mod:`seismolake.sources.versions`); a run that fails leaves them the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake import session
from seismolake.operators import curate
from seismolake.sources import tables, zones
from seismolake.sources.versions import Versions

OBJECT_COLUMNS = ["file_path", "dt", "hour", "modified_at", "body"]
OBJECT_DDL = "file_path STRING, modified_at TIMESTAMP, body STRING, dt STRING, hour STRING"

#: Text in one file of a compacted zone, before compression.
FILE_BYTES = 256 << 20


def by_volume(objects: DataFrame, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Objects gathered for a write by dt and hour, with as many tasks per hour as its volume fills files."""
    hour = ["dt", "hour"]
    size = F.sum(F.coalesce(F.octet_length("body"), F.lit(0)) + F.octet_length("file_path"))
    volume = objects.groupBy(hour).agg(F.ceil(size / file_bytes).alias("files")).checkpoint()
    files = volume.agg(F.coalesce(F.sum("files"), F.lit(1))).first()[0]
    part = F.pmod(F.xxhash64("file_path"), F.col("files"))
    return objects.join(volume, hour).withColumn("part", part).repartition(files, *hour, "part").drop("part", "files")


def compact_archive(spark: SparkSession, objects: DataFrame, root: str, file_bytes: int = FILE_BYTES) -> None:
    """Write ``objects`` (file_path, body, modified_at) as a new version of the compacted archive and switch to it.

    Objects inside a dt/hour partition go to the zone, all others to a table
    beside it. Values are stored as they are, invalid JSON and repeats included.
    """
    versions = Versions(spark, root)
    path = versions.new_folder()
    placed = curate.path_partitions(objects)
    inside = (F.col("dt") != "") & (F.col("hour") != "")
    zone = by_volume(placed.where(inside), file_bytes).select("file_path", "modified_at", "body", "dt", "hour")
    zone.sortWithinPartitions("dt", "hour", "file_path").write.partitionBy("dt", "hour").parquet(f"{path}/zone")
    placed.where(~inside).select("file_path", "modified_at", "body").write.parquet(f"{path}/outside")
    versions.publish(path)


def read_compacted(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The current version's objects inside partitions, and those outside any."""
    _, path = Versions(spark, root).current()
    zone = spark.read.schema(OBJECT_DDL).parquet(f"{path}/zone").select(*OBJECT_COLUMNS)
    return zone, spark.read.schema("file_path STRING, modified_at TIMESTAMP, body STRING").parquet(f"{path}/outside")


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw archive in few files per hour, every object's path, time and body unchanged."""
    root = f"{session.run_folder(spark, 'archive-compaction')}/archive"
    compact_archive(spark, tables.raw_archive(spark, data_dir), root)
    return read_compacted(spark, root)[0]


def curated_history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated history with each revision once, in its earliest partition, as a new version of the table."""
    versions = Versions(spark, f"{session.run_folder(spark, 'curated-compaction')}/curated")
    path = versions.new_folder()
    zones.replace_curated(curate.compact_history(tables.curated_history(spark, data_dir)), path)
    versions.publish(path)
    return zones.read_curated(spark, versions.current()[1])
