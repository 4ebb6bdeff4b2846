"""Dead-letter replay jobs, each a function of (spark, data_dir).

A replay run writes in this order: republished records to the stream log,
then acknowledgements for every handled message, then the run summary.
Acknowledging last means a crash can only repeat a send, never lose one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake import rules, session
from seismolake.operators import ingest, replay, route
from seismolake.sources import tables

ACK_DDL = "message_id BIGINT, acked_ms BIGINT, action STRING"


def _triaged(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay.triage(replay.scan(tables.dead_letters(spark, data_dir), tables.replay_acks(spark, data_dir)))


def dlq_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    scanned = replay.scan(tables.dead_letters(spark, data_dir), tables.replay_acks(spark, data_dir))
    return scanned.select("message_id", "sent_ms", "reason", "quake_id", "magnitude", "payload", "parsed")


def replay_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _triaged(spark, data_dir).select("message_id", "reason", "action")


def replay_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay.republish(_triaged(spark, data_dir))


def replay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay.summary(_triaged(spark, data_dir))


def dlq_take(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay.take(_triaged(spark, data_dir)).select("message_id", "sent_ms", "action")


def dlq_backlog_age(spark: SparkSession, data_dir: str) -> DataFrame:
    dead = tables.dead_letters(spark, data_dir)
    return replay.backlog_age(replay.scan(dead, tables.replay_acks(spark, data_dir)), dead)


def repeated_acknowledgements(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay.repeated_acknowledgements(tables.replay_acks(spark, data_dir), tables.dead_letters(spark, data_dir))


def replay_reroute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each republished dead letter lands when the router sees it again."""
    records = replay.republish(_triaged(spark, data_dir)).select(
        F.col("message_id").alias("seq"), "key", "data", F.lit(0).cast("bigint").alias("processed_ms")
    )
    r = route.route_records(records)
    return r.select(F.col("seq").alias("message_id"), "quake_id", "mag", "route", "alert")


def run_capped(
    dead: DataFrame,
    acks: DataFrame,
    ack_log: str,
    stream_log: str,
    n: int | None,
    acked_ms: int,
    first_seq: Column | None = None,
) -> DataFrame:
    """One replay run over the messages ``acks`` lacks (the ``n`` oldest, or all when ``n`` is None).

    Appends replayed records to ``stream_log``, numbered from ``first_seq``,
    then one acknowledgement per handled message to ``ack_log``, and returns
    the handled rows, without the payloads of noise.
    """
    triaged = replay.triage(replay.scan(dead, acks, noise_payloads=False))
    handled = replay.take(triaged, n) if n is not None else triaged
    handled = handled.checkpoint(eager=True)
    sent = replay.republish(handled).select(
        "key", F.col("payload").alias("text"), F.lit(acked_ms).cast("bigint").alias("processed_ms")
    )
    ingest.log_records(sent, first_seq).write.mode("append").parquet(stream_log)
    replay.acknowledgements(handled, F.lit(acked_ms)).write.mode("append").parquet(ack_log)
    return handled


def read_acks(spark: SparkSession, ack_log: str) -> DataFrame:
    """Acknowledgements that replay runs appended."""
    return spark.read.schema(ACK_DDL).parquet(ack_log)


def now_ms(spark: SparkSession) -> int:
    return spark.range(1).select(F.unix_millis(F.current_timestamp())).first()[0]


def dlq_acknowledge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handle the capped batch of oldest messages, acknowledge them, return what is still pending."""
    folder = session.run_folder(spark, "dlq-acknowledge")
    dead, acks = tables.dead_letters(spark, data_dir), tables.replay_acks(spark, data_dir)
    ack_log = f"{folder}/replay_acks"
    run_capped(dead, acks, ack_log, f"{folder}/stream_log", rules.REPLAY_BATCH_CAP, now_ms(spark))
    return replay.pending(dead, acks.unionByName(read_acks(spark, ack_log))).select("message_id", "sent_ms")


def replay_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handle every pending message in one run: republish, acknowledge, summarise."""
    folder = session.run_folder(spark, "replay-run")
    dead, acks = tables.dead_letters(spark, data_dir), tables.replay_acks(spark, data_dir)
    handled = run_capped(dead, acks, f"{folder}/replay_acks", f"{folder}/stream_log", None, now_ms(spark))
    replay.summary(handled).write.parquet(f"{folder}/summary")
    return replay.run_rows(handled)
