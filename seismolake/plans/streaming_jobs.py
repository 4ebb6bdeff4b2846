"""Streaming jobs over the event stream, each a function of (spark, data_dir).

Each job appends the stream records to a fresh stream log, then runs a
checkpointed Structured Streaming query over it and returns the stored
result. Two jobs land the log in two halves and restart from the checkpoint
in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake import session
from seismolake.sources import tables
from seismolake.streaming import router


def _halves(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records up to about the median arrival time, and those after it."""
    cut = records.approxQuantile("processed_ms", [0.5], 0.01)
    late = F.coalesce(F.col("processed_ms") > F.lit(cut[0] if cut else None), F.lit(False))
    return records.where(~late), records.where(late)


def latest_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state kept by a stateful stream; stopped halfway and restarted from its checkpoint."""
    folder = session.run_folder(spark, "latest-state-stream")
    for half in _halves(tables.stream_records(spark, data_dir)):
        router.append_log(half, f"{folder}/stream_log")
        router.start_latest_state(spark, f"{folder}/stream_log", f"{folder}/out").awaitTermination()
    return router.read_stream_state(spark, f"{folder}/out")


def alerts_per_hour_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per arrival hour from a checkpointed streaming aggregate."""
    folder = session.run_folder(spark, "alerts-per-hour")
    router.append_log(tables.stream_records(spark, data_dir), f"{folder}/stream_log")
    router.start_alerts_per_hour(spark, f"{folder}/stream_log", f"{folder}/out").awaitTermination()
    return router.read_alerts_per_hour(spark, f"{folder}/out")


def route_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route half of the stream, stop, and route the rest from the checkpoint; rows of each output."""
    folder = session.run_folder(spark, "route-restart")
    sinks = router.RouterSinks(f"{folder}/out")
    for half in _halves(tables.stream_records(spark, data_dir)):
        router.append_log(half, f"{folder}/stream_log")
        router.start_router(spark, f"{folder}/stream_log", sinks).awaitTermination()
    counts = None
    for name, df in router.router_outputs(spark, sinks).items():
        one = df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("output"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts
