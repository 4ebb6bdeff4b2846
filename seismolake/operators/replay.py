"""Dead-letter triage and replay.

The dead-letter table is append-only; handled messages are recorded in an
acknowledgement ledger, and the pending backlog is the anti-join of the two.
A run triages every pending message: noise is skipped, anything else with
a non-empty payload is republished to the stream unchanged, and the rest is
discarded. Replayed messages are acknowledged only after their records are
written, so a crash between the two repeats a send rather than losing it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake import rules
from seismolake.functions import envelope as env

BODY_DDL = "reason VARIANT, quake_id VARIANT, magnitude VARIANT, payload VARIANT"


def pending(dead: DataFrame, acks: DataFrame) -> DataFrame:
    """Messages never acknowledged, whatever the recorded action."""
    return dead.join(acks.select("message_id"), "message_id", "left_anti")


def _is_noise(reason: Column) -> Column:
    return F.coalesce(reason == rules.NOISE_REASON, F.lit(False))


def scan(dead: DataFrame, acks: DataFrame, noise_payloads: bool = True) -> DataFrame:
    """Pending messages with reason, id, magnitude and payload read from the body.

    Noise is never sent again: without ``noise_payloads`` its payloads,
    most of a backlog, are not written out as text.
    """
    p = pending(dead, acks).withColumn("_b", env.parse_object(env.quote_bare_numbers("body"), BODY_DDL))
    magnitude = F.col("_b.magnitude")
    mag_is_number = env.vtype(magnitude, "$").rlike("^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL.*|FLOAT|DOUBLE)$")
    payload = F.col("_b.payload")
    reason = env.text(F.col("_b.reason"), "$")
    wanted = env.is_object(payload) if noise_payloads else ~_is_noise(reason) & env.is_object(payload)
    return p.select(
        "message_id",
        "sent_ms",
        "receive_count",
        reason.alias("reason"),
        env.text(F.col("_b.quake_id"), "$").alias("quake_id"),
        F.when(mag_is_number, env.vget(magnitude, "$", "double")).alias("magnitude"),
        F.when(wanted, env.json_text(payload)).alias("payload"),
        F.col("_b").isNotNull().alias("parsed"),
    )


def messages(dead_letters: DataFrame, noise_payloads: bool = True) -> DataFrame:
    """The router's dead letters as queue messages that :func:`scan` reads, payload text unchanged.

    Without ``noise_payloads``, letters that no run sends again go without
    their payloads, so that triage does not parse them.
    """
    fields = F.to_json(F.struct("reason", "quake_id", "magnitude"))
    payload = F.col("payload") if noise_payloads else F.when(~_is_noise(F.col("reason")), F.col("payload"))
    body = F.concat(F.regexp_replace(fields, r"\}$", ""), F.lit(',"payload":'), F.coalesce(payload, F.lit("null")), F.lit("}"))
    return dead_letters.select(
        "message_id", F.col("processed_ms").alias("sent_ms"), F.lit(0).alias("receive_count"), body.alias("body")
    )


def action_column(reason: Column, payload: Column) -> Column:
    """'skipped' for exact noise, 'replayed' for a non-empty object payload, else 'discarded'."""
    non_empty = F.coalesce(F.size(F.json_object_keys(env.quote_bare_numbers(payload))) > 0, F.lit(False))
    return (
        F.when(_is_noise(reason), F.lit(rules.ACTION_SKIPPED))
        .when(non_empty, F.lit(rules.ACTION_REPLAYED))
        .otherwise(F.lit(rules.ACTION_DISCARDED))
    )


def triage(scanned: DataFrame) -> DataFrame:
    return scanned.withColumn("action", action_column(F.col("reason"), F.col("payload")))


def republish_key(payload: Column) -> Column:
    """The payload's feature id when it is a non-empty string, else the replay key."""
    v = env.parse_document(payload)
    fid = env.vget(v, "$.feature.id", "string")
    is_text = env.vtype(v, "$.feature.id") == "STRING"
    return F.when(F.coalesce(is_text & (fid != ""), F.lit(False)), fid).otherwise(F.lit(rules.REPLAY_KEY))


def encode_record(payload: Column) -> Column:
    """Base64 of the payload's UTF-8 bytes on one line."""
    return F.regexp_replace(F.base64(F.encode(payload, "UTF-8")), r"[\r\n]", "")


def republish(triaged: DataFrame) -> DataFrame:
    """Stream records for the replayed messages: key, payload and encoded data."""
    r = triaged.where(F.col("action") == rules.ACTION_REPLAYED)
    return r.select(
        "message_id",
        republish_key(F.col("payload")).alias("key"),
        "payload",
        encode_record(F.col("payload")).alias("data"),
    )


def run_rows(triaged: DataFrame) -> DataFrame:
    """One row per handled message: action, and key and payload for replayed ones."""
    replayed = F.col("action") == rules.ACTION_REPLAYED
    return triaged.select(
        "message_id",
        "action",
        F.when(replayed, republish_key(F.col("payload"))).alias("key"),
        F.when(replayed, F.col("payload")).alias("payload"),
    )


def take(triaged: DataFrame, n: int = rules.REPLAY_BATCH_CAP) -> DataFrame:
    """The ``n`` oldest pending messages by (sent_ms, message_id)."""
    return triaged.orderBy("sent_ms", "message_id").limit(n)


def acknowledgements(handled: DataFrame, acked_ms: Column) -> DataFrame:
    """Ledger rows for handled messages, stamped with ``acked_ms``."""
    return handled.select("message_id", acked_ms.cast("bigint").alias("acked_ms"), "action")


def summary(triaged: DataFrame) -> DataFrame:
    """One row: run status and counts per action (zeros, not nulls, when nothing is pending)."""
    counts = triaged.agg(
        F.count("*").alias("_n"),
        F.count_if(F.col("action") == rules.ACTION_REPLAYED).cast("bigint").alias("records_replayed"),
        F.count_if(F.col("action") == rules.ACTION_SKIPPED).cast("bigint").alias("records_skipped"),
        F.count_if(F.col("action") == rules.ACTION_DISCARDED).cast("bigint").alias("records_discarded"),
    )
    status = F.when(F.col("_n") > 0, F.lit(rules.STATUS_COMPLETED)).otherwise(F.lit(rules.STATUS_NO_MESSAGES))
    return counts.select(status.alias("status"), "records_replayed", "records_skipped", "records_discarded")


def backlog_age(scanned: DataFrame, dead: DataFrame) -> DataFrame:
    """Pending backlog per stored reason: size, age against the newest message, receive counts.

    The reference time is a scalar subquery over the whole dead-letter
    table, evaluated once and inlined into the aggregate.
    """
    ref = dead.agg(F.max("sent_ms")).scalar()
    return scanned.groupBy("reason").agg(
        F.count("*").alias("messages"),
        F.min("sent_ms").alias("oldest_sent_ms"),
        (ref - F.min("sent_ms")).alias("max_age_ms"),
        F.avg((ref - F.col("sent_ms")).cast("double")).alias("mean_age_ms"),
        F.max("receive_count").alias("max_receive_count"),
    )


def repeated_acknowledgements(acks: DataFrame, dead: DataFrame) -> DataFrame:
    """Messages acknowledged two or more times, and whether they still exist."""
    per_msg = acks.groupBy("message_id").agg(
        F.count("*").alias("acks"),
        F.min("acked_ms").alias("first_acked_ms"),
        F.max("acked_ms").alias("last_acked_ms"),
        F.array_join(F.array_sort(F.collect_set("action")), ",").alias("actions"),
    ).where(F.col("acks") >= 2)
    ids = dead.select("message_id", F.lit(True).alias("present")).dropDuplicates(["message_id"])
    return per_msg.join(ids, "message_id", "left").select(
        "message_id", "acks", "first_acked_ms", "last_acked_ms", "actions", F.coalesce("present", F.lit(False)).alias("present")
    )


# DuckDB statement over the landed replay_acks and dead_letters tables.
REPEATED_ACKNOWLEDGEMENTS_SQL = """
SELECT a.message_id, a.acks, a.first_acked_ms, a.last_acked_ms, a.actions,
  a.message_id IN (SELECT message_id FROM dead_letters) AS present
FROM (
  SELECT message_id, count(*) AS acks, min(acked_ms) AS first_acked_ms, max(acked_ms) AS last_acked_ms,
    array_to_string(list_sort(list_distinct(list(action))), ',') AS actions
  FROM replay_acks GROUP BY message_id HAVING count(*) >= 2
) a
"""
