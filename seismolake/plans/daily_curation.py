"""Curation in daily runs over the objects written since the last one.

A run's rows lie under dt=/hour=/batch=<run day>, so a repeated run replaces
its own. Which revisions are new is judged by the stored history and by
earlier runs only. The last step of a run publishes its day; the next run
begins after the newest published one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seismolake import session
from seismolake.operators import curate
from seismolake.sources import tables, zones
from seismolake.sources.versions import Versions, read_if_present

REPORT_COLUMNS = ["run_dt", "dt", "hour", "appended", "is_new"]


class DailyCuration:
    """A curated table that daily runs add to, on top of ``history``."""

    def __init__(self, spark: SparkSession, root: str, history: DataFrame):
        self.spark, self.history, self.path = spark, history, f"{root}/curated"
        self.done = Versions(spark, f"{root}/runs")
        self.table = f"seismolake.daily_{root.rsplit("-", 1)[-1]}"
        zones.create_database(spark, "seismolake")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({curate.CURATED_DDL}, batch STRING) "
            f"USING PARQUET PARTITIONED BY (dt, hour, batch) LOCATION '{self.path}'"
        )

    def appended(self) -> DataFrame:
        """The rows of all runs, with their run day as ``batch``."""
        ddl = f"{curate.CURATED_DDL}, batch STRING"
        rows = read_if_present(self.spark, self.path, ddl)
        return self.spark.createDataFrame([], ddl) if rows is None else rows

    def run(self, objects: DataFrame, day: str) -> None:
        """Curate one day's objects and append the revisions that the table lacks."""
        keys = ["quake_id", "updated_ms"]
        held = self.history.select(keys).union(self.appended().where(F.col("batch") < day).select(keys))
        fresh = curate.new_revisions(curate.curate(objects), held).checkpoint(eager=True)
        zones.write_hourly_batch(fresh, self.path, day)
        written = [{"dt": r.dt, "hour": r.hour, "batch": day} for r in fresh.select("dt", "hour").distinct().collect()]
        zones.register_written(self.spark, self.table, written)
        self.done.publish(self.path, day)

    def run_pending(self, objects: DataFrame) -> None:
        """One run per UTC day of ``modified_at`` after the last published run, oldest first."""
        last = self.done.current()
        days = objects.withColumn("day", F.date_format(F.to_utc_timestamp("modified_at", F.current_timezone()), "yyyy-MM-dd"))
        if last is not None:
            days = days.where(F.col("day") > last[0])
        for row in days.select("day").distinct().orderBy("day").collect():
            self.run(days.where(F.col("day") == row.day).select("file_path", "body"), row.day)

    def report(self) -> DataFrame:
        """Rows that each run appended per partition, and whether the partition was new then."""
        runs = self.appended().groupBy(F.col("batch").alias("run_dt"), "dt", "hour").agg(F.count("*").alias("appended"))
        before = self.history.select("dt", "hour", F.lit(True).alias("stored")).distinct()
        first = F.min("run_dt").over(Window.partitionBy("dt", "hour"))  # one row per run and partition
        is_new = F.col("stored").isNull() & (F.col("run_dt") == F.col("first"))
        return runs.withColumn("first", first).join(before, ["dt", "hour"], "left").withColumn("is_new", is_new).select(*REPORT_COLUMNS)


def daily_curation_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed archive curated day by day on top of the curated history; what each run wrote."""
    runs = DailyCuration(spark, session.run_folder(spark, "daily-curation"), tables.curated_history(spark, data_dir))
    runs.run_pending(tables.raw_archive(spark, data_dir))
    return runs.report()
