"""Revisions and events put together from everything that still holds them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake.functions import envelope as env
from seismolake.functions import timefmt
from seismolake.operators import curate, ingest, replay
from seismolake.operators import route as rt
from seismolake.operators.history import connected_components

#: Stores that may hold a revision, the preferred one first.
SOURCES = ("archive", "stream", "letters", "state", "feed")


def _held(df: DataFrame, source: str, feature: Column | None, ms: Column | None, number: str | None, text: str | None = None, pos: str | None = None) -> DataFrame:
    """Flat rows of one store, with its rank and the key that orders its rows."""
    if feature is not None:
        parsed = df.select("*", F.inline(F.array(F.struct(feature.alias("_feature")))))
        fields = env.feature_fields(F.col("_feature"), integral_times=False)
        df = parsed.select(*df.columns, *[c.alias(f"flat_{n}") for n, c in fields.items()])
    fields = [F.col(f"flat_{c}" if feature is not None else c).alias(c) for c in env.FLAT_COLUMNS]
    dt, hour = (F.col("dt"), F.col("hour")) if ms is None else (timefmt.utc_date(ms), timefmt.utc_hour(ms))
    key = [F.col(c) if c else F.lit(None) for c in (number, pos, text)]
    kinds = ("bigint", "int", "string")
    order = F.struct(F.lit(SOURCES.index(source)).alias("rank"), *[k.cast(t).alias(f"key_{t}") for k, t in zip(key, kinds, strict=True)])
    return df.select(*fields, dt.alias("dt"), hour.alias("hour"), order.alias("held"))


def held_revisions(objects: DataFrame, records: DataFrame, letters: DataFrame, snapshot: DataFrame, polls: DataFrame) -> DataFrame:
    """Every envelope that any store holds, flattened by the batch rules; ``held`` orders stores and their rows.

    Outside the archive dt and hour are those of the time at which the store
    took the envelope.
    """
    decoded = rt.decode_records(records).select("seq", "processed_ms", "envelope_feature")
    payloads = replay.scan(letters, letters.sparkSession.createDataFrame([], "message_id BIGINT")).select("message_id", "sent_ms", "payload")
    elements = ingest.features(polls).withColumn("polled_ms", F.unix_millis("polled_at"))
    of_payload = env.parse_object("payload")["feature"]
    parts = [
        _held(curate.flatten_batch(objects), "archive", None, None, None, text="file_path"),
        _held(decoded, "stream", F.col("envelope_feature"), F.col("processed_ms"), "seq"),
        _held(payloads, "letters", of_payload, F.col("sent_ms"), "message_id"),
        _held(snapshot, "state", of_payload, F.col("updated_at"), None, text="quake_id"),
        _held(elements, "feed", F.col("element"), F.col("polled_ms"), "poll_id", pos="pos"),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def missing_revisions(held: DataFrame, curated: DataFrame) -> DataFrame:
    """Clean revisions that the curated history lacks, each once, as curated rows with their ``source``.

    The earliest dt and hour wins, then the preferred store, then its first row.
    """
    fields = [*env.FLAT_COLUMNS, "dt", "hour", "held"]
    order = F.struct("dt", F.col("hour").try_cast("int"), "held", "hour")
    clean = curate.clean(held).groupBy("quake_id", "updated_ms").agg(F.min_by(F.struct(*fields), order).alias("s")).select("s.*")
    source = F.element_at(F.array(*map(F.lit, SOURCES)), F.col("held.rank") + 1)
    rows = curate.enrich(clean).select(*curate.CURATED_COLUMNS, source.alias("source"))
    return curate.new_revisions(rows, curated)


def merged_events(routed: DataFrame) -> DataFrame:
    """One row per earthquake: events whose deliveries name each other's ids are the same one.

    Returns the current delivery's ``quake_id``, ``updated_ms``, ``mag``,
    ``place`` and ``event_time_ms`` (greatest revision time, null lowest, then
    last arrival), all ``ids`` in ascending order, how many of them deliveries
    were ``reported`` under, and the number of ``deliveries``. Deliveries are
    reduced per id first, so an event that was delivered very often costs no
    more than others where ids are merged.
    """
    feature = F.col("feature")
    named = F.when(env.vtype(feature, "$.properties.ids") == "STRING", env.text(feature, "$.properties.ids"))
    fields = ["quake_id", "updated_ms", "mag", "place", "event_time_ms"]
    blank = r"(?U)^\s*$"
    accepted = rt.accepted(routed).where(~F.col("quake_id").rlike(blank))
    deliveries = rt.distinct_deliveries(accepted.select("seq", "processed_ms", *fields, named.alias("named")))
    deliveries = deliveries.checkpoint(eager=True)
    order = F.struct(F.col("updated_ms").isNotNull().alias("known"), F.coalesce("updated_ms", F.lit(0)).alias("ms"), "processed_ms", "seq")
    per_id = deliveries.groupBy("quake_id").agg(
        F.count("*").alias("deliveries"), F.max(order).alias("order"), F.max_by(F.struct(*fields), order).alias("current")
    )
    links = deliveries.select("quake_id", "named").distinct()
    links = links.select(F.col("quake_id").alias("a"), F.explode(F.split("named", ",")).alias("b")).where(~F.col("b").rlike(blank)).distinct()
    ids = per_id.select(F.col("quake_id").alias("id")).union(links.select("b")).distinct()
    labels = connected_components(ids, links)
    return labels.join(per_id, F.col("id") == F.col("quake_id"), "left").groupBy("label").agg(
        F.max_by("current", "order").alias("current"),
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.count("quake_id").alias("reported_ids"),
        F.sum("deliveries").alias("deliveries"),
    ).select("current.*", "ids", "reported_ids", "deliveries")
