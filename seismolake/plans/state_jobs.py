"""The latest-state table carried through daily cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake import session
from seismolake.operators import route, state
from seismolake.sources import tables
from seismolake.sources.versions import StateTable

FEED_COLUMNS = ["dt", "quake_id", "change", "updated_at", "updated_ms", "previous_updated_ms", "payload"]


def run_cycle(table: StateTable, arrivals: DataFrame, day: str) -> None:
    """Apply one day's last arrivals to the state that earlier days left, and store them as that day's changes.

    The cycle reads only what was stored before ``day``, so repeating it,
    even after later ones, writes the same changes again.
    """
    stored = table.read(before=day, columns=("updated_ms",))
    table.write(state.state_changes(arrivals, stored), day)


def run_cycles(table: StateTable, arrivals: DataFrame) -> None:
    """One cycle per arrival day in ``arrivals`` (dt and the columns of the state), oldest first."""
    days = sorted(row.dt for row in arrivals.select("dt").distinct().collect())
    for number, day in enumerate(days, 1):
        run_cycle(table, arrivals.where(F.col("dt") == day).drop("dt"), day)
        if number % table.FOLD_EVERY == 0:
            table.fold(day)


def state_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of the latest-state table, day by day, starting from the stored snapshot.

    Followers that apply the rows in the order of ``dt`` hold the same state.
    """
    folder = session.run_folder(spark, "state-cycles")
    routed = route.route_records(tables.stream_records(spark, data_dir))
    state.daily_last_write(routed).write.partitionBy("dt").parquet(f"{folder}/arrivals")
    arrivals = spark.read.schema("quake_id STRING, updated_at BIGINT, seq BIGINT, updated_ms BIGINT, payload STRING, dt STRING")
    table = StateTable(spark, f"{folder}/state")
    table.start(state.snapshot_rows(tables.quake_state(spark, data_dir)))
    run_cycles(table, arrivals.parquet(f"{folder}/arrivals"))
    changes = table.read_changes()
    if changes is None:
        return spark.createDataFrame([], "dt STRING, quake_id STRING, change STRING, updated_at BIGINT, updated_ms BIGINT, previous_updated_ms BIGINT, payload STRING")
    return changes.withColumnRenamed("cycle", "dt").select(*FEED_COLUMNS)
