"""The dead-letter loop: triage, replay and route again until no letter is pending.

Letters come from the router (``router``), from the landed queue (``queue``)
and from replayed messages that the router rejected again (``replay``). Each
round handles all pending letters in this order: store what will be sent,
append it to the stream log, acknowledge every letter, route the log. A round
that is repeated after a crash finds what it stored and sends the same
records with the same sequence numbers, which the router knows as copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake import rules, session
from seismolake.operators import replay
from seismolake.plans import replay_jobs
from seismolake.sources import tables, zones
from seismolake.sources.versions import read_if_present
from seismolake.streaming import router

LETTER_DDL = "origin STRING, message_id BIGINT, reason STRING, payload STRING, action STRING"
SENT_DDL = "seq BIGINT, origin STRING, message_id BIGINT, key STRING, data STRING, processed_ms BIGINT"
ACK_DDL = "origin STRING, message_id BIGINT, acked_ms BIGINT, action STRING"


class Loop:
    """The folders of one loop: stream log, router outputs, handled letters, sent records, acknowledgements."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.log = spark, f"{folder}/stream_log"
        self.sinks = router.RouterSinks(f"{folder}/router")
        self.letters, self.sent, self.acks = (f"{folder}/{name}" for name in ("letters", "sent", "acknowledgements"))

    def route(self) -> None:
        router.start_router(self.spark, self.log, self.sinks).awaitTermination()

    def rejected(self) -> DataFrame:
        """The router's dead letters; message_id is the delivery's sequence number."""
        return router.router_outputs(self.spark, self.sinks)["dead_letters"]

    def pending(self, letters: DataFrame) -> DataFrame:
        acks = read_if_present(self.spark, self.acks, ACK_DDL)
        return letters if acks is None else letters.join(acks, ["origin", "message_id"], "left_anti")

    def sent_in(self, number: int) -> DataFrame:
        """The records that a round stored to be sent."""
        sent = read_if_present(self.spark, self.sent, f"{SENT_DDL}, batch STRING")
        if sent is None:
            return self.spark.createDataFrame([], SENT_DDL)
        return sent.where(F.col("batch") == str(number)).drop("batch")

    def records(self, triaged: DataFrame) -> DataFrame:
        """Stream records for the letters to replay, numbered after the log's last one."""
        log = self.spark.read.schema(router.RECORD_DDL).parquet(self.log)
        last = log.agg(F.coalesce(F.max("seq"), F.lit(-1))).first()[0]
        chosen = triaged.where(F.col("action") == rules.ACTION_REPLAYED)
        return chosen.select(
            (F.lit(last + 1) + F.monotonically_increasing_id()).alias("seq"),
            "origin",
            "message_id",
            replay.republish_key(F.col("payload")).alias("key"),
            replay.encode_record(F.col("payload")).alias("data"),
            F.lit(replay_jobs.now_ms(self.spark)).cast("bigint").alias("processed_ms"),
        )

    def acknowledge(self, triaged: DataFrame) -> None:
        acked = F.lit(replay_jobs.now_ms(self.spark)).cast("bigint").alias("acked_ms")
        triaged.select("origin", "message_id", acked, "action").write.mode("append").parquet(self.acks)

    def run_round(self, number: int, letters: DataFrame) -> DataFrame:
        """Handle those of ``letters`` that are pending, route what they send, and return the letters this raised."""
        triaged = replay.triage(self.pending(letters)).checkpoint(eager=True)
        if not triaged.isEmpty():
            if self.sent_in(number).isEmpty():
                zones.write_keyed(self.records(triaged), self.sent, number)
            zones.write_keyed(triaged.select("origin", "message_id", "reason", "payload", "action"), self.letters, number)
            router.append_log(self.sent_in(number).select("seq", "key", "data", "processed_ms"), self.log)
            self.acknowledge(triaged)
        self.route()
        sent = self.sent_in(number).select("seq", F.col("message_id").alias("of"))
        again = self.rejected().join(sent, F.col("message_id") == F.col("seq"))
        return again.select(F.lit("replay").alias("origin"), F.col("of").alias("message_id"), "reason", "payload")

    def run(self, letters: DataFrame) -> None:
        """Rounds until none sends anything; the first handles ``letters``, each later one what the last one raised."""
        number = 0
        raised = self.run_round(number, letters)
        while not self.sent_in(number).isEmpty():
            number += 1
            raised = self.run_round(number, raised)

    def report(self) -> DataFrame:
        """Every handled letter with its action and, when it was replayed, the route of the new delivery."""
        letters = read_if_present(self.spark, self.letters, LETTER_DDL)
        if letters is None:
            return self.spark.createDataFrame([], "origin STRING, message_id BIGINT, reason STRING, action STRING, route STRING")
        sent = read_if_present(self.spark, self.sent, SENT_DDL).select("seq", "origin", "message_id")
        routes = router.read_deliveries(self.spark, self.sinks).select("seq", "route").join(sent, "seq").drop("seq")
        return letters.join(routes, ["origin", "message_id"], "left").select("origin", "message_id", "reason", "action", "route")


def dead_letter_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the landed stream, then handle its dead letters and the pending queue until nothing is pending."""
    loop = Loop(spark, session.run_folder(spark, "dead-letter-loop"))
    router.append_log(tables.stream_records(spark, data_dir), loop.log)
    loop.route()
    queue = replay.scan(tables.dead_letters(spark, data_dir), tables.replay_acks(spark, data_dir))
    letters = [rows.select(F.lit(origin).alias("origin"), "message_id", "reason", "payload") for origin, rows in (("router", loop.rejected()), ("queue", queue))]
    loop.run(letters[0].unionByName(letters[1]))
    return loop.report()
