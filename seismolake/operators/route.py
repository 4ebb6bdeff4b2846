"""The stream router: decode each delivery, then route it.

Every record of the event stream ends in exactly one route:

* ``malformed`` - the data is not base64 of UTF-8 JSON object text;
* ``dropped``   - the feature has no id (null or empty; one space is an id);
* ``dead``      - the magnitude is known and below the noise floor;
* ``accepted``  - everything else, null magnitudes included.

Accepted deliveries feed the latest state, the raw and serving zones and,
at or above the alert threshold, the alert outbox. All functions here are
narrow ``DataFrame -> DataFrame`` transforms shared by the batch jobs and
the streaming router; none shuffles except :func:`distinct_deliveries`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake import rules
from seismolake.functions import envelope as env
from seismolake.functions import timefmt


def decode_records(records: DataFrame, marked: bool = False) -> DataFrame:
    """Decode stream records into envelope fields.

    Adds ``ok`` (valid base64 of UTF-8 text of a JSON object), ``payload``
    (that text, unchanged), ``source``, ``ingested_at_epoch_ms`` and
    ``envelope_feature`` (VARIANT). Undecodable rows keep nulls. ``marked``
    keeps bare NaN tokens apart from text, for a feature written back as JSON.
    """
    texts = records.withColumn("_text", env.base64_utf8("data"))
    text = F.col("_text")
    envelope = env.parse_object(env.quote_bare_numbers(text) if marked else text)
    parsed = env.with_parsed(texts, "_env", envelope)
    ok = F.col("_env").isNotNull()
    return parsed.select(
        *[c for c in records.columns],
        ok.alias("ok"),
        F.when(ok, F.col("_text")).alias("payload"),
        env.vget(F.col("_env.source"), "$", "string").alias("source"),
        env.vget(F.col("_env.ingested_at_epoch_ms"), "$", "bigint").alias("ingested_at_epoch_ms"),
        F.col("_env.feature").alias("envelope_feature"),
    )


def decoded_view(records: DataFrame) -> DataFrame:
    """Decode records into the columns of the decode report (feature as JSON text)."""
    d = decode_records(records, marked=True)
    return d.select(
        "seq",
        "key",
        "processed_ms",
        "ok",
        "payload",
        "source",
        "ingested_at_epoch_ms",
        env.json_text(F.col("envelope_feature")).alias("feature"),
    )


def route_column(
    ok: Column, quake_id: Column, mag: Column, noise_floor: float = rules.NOISE_FLOOR
) -> Column:
    return (
        F.when(~ok, F.lit(rules.ROUTE_MALFORMED))
        .when(quake_id.isNull() | (quake_id == ""), F.lit(rules.ROUTE_DROPPED))
        .when(mag.isNotNull() & (mag < noise_floor), F.lit(rules.ROUTE_DEAD))
        .otherwise(F.lit(rules.ROUTE_ACCEPTED))
    )


def alert_column(route: Column, mag: Column, threshold: float = rules.ALERT_THRESHOLD) -> Column:
    return (route == rules.ROUTE_ACCEPTED) & F.coalesce(mag >= threshold, F.lit(False))


def route_records(
    records: DataFrame,
    noise_floor: float = rules.NOISE_FLOOR,
    alert_threshold: float = rules.ALERT_THRESHOLD,
) -> DataFrame:
    """Decode and route every record (copies included; see :func:`distinct_deliveries`).

    Output keeps the record columns and adds ``ok``, ``payload``,
    ``source``, ``ingested_at_epoch_ms``, ``feature`` (VARIANT), the nine
    flat fields with stream typing, ``mag_type`` (JSON type of the
    magnitude), ``net``, ``route``, ``alert``, ``dt`` and ``hour``.
    """
    d = decode_records(records).withColumnRenamed("envelope_feature", "feature")
    feature = F.col("feature")
    fields = env.feature_fields(feature, integral_times=True)
    d = d.select(
        "*",
        *[c.alias(n) for n, c in fields.items()],
        env.vtype(feature, "$.properties.mag").alias("mag_type"),
        env.text(feature, "$.properties.net").alias("net"),
    )
    route = route_column(F.col("ok"), F.col("quake_id"), F.col("mag"), noise_floor)
    return d.select(
        "*",
        route.alias("route"),
        alert_column(route, F.col("mag"), alert_threshold).alias("alert"),
        timefmt.utc_date("processed_ms").alias("dt"),
        timefmt.utc_hour("processed_ms").alias("hour"),
    )


def distinct_deliveries(df: DataFrame) -> DataFrame:
    """One row per ``seq``: redelivered copies of a record are identical rows.

    The rows are dealt by ``seq`` first. Otherwise each task would sort all
    that it reads, texts included, before the shuffle as well as after it,
    to find the few copies that lie in one file.
    """
    return df.repartition("seq").dropDuplicates(["seq"])


REPORT_COLUMNS = ["seq", "processed_ms", "quake_id", "mag", "route", "alert", "dt", "hour"]


def route_report(routed: DataFrame) -> DataFrame:
    """The router's per-delivery report."""
    return distinct_deliveries(routed.select(*REPORT_COLUMNS))


def accepted(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("route") == rules.ROUTE_ACCEPTED)


def _once(distinct: bool, rows: DataFrame) -> DataFrame:
    return rows if distinct else distinct_deliveries(rows)


DEAD_LETTER_COLUMNS = ["reason", "quake_id", "magnitude", "payload", "message_id", "processed_ms", "raw_data"]


def noise_dead_letters(routed: DataFrame, distinct: bool = False) -> DataFrame:
    """A dead letter per delivery routed 'dead' (magnitude below the floor).

    Here and below, ``distinct`` says that ``routed`` has no copies to remove.
    """
    dead = routed.where(F.col("route") == rules.ROUTE_DEAD)
    return _once(
        distinct,
        dead.select(
            F.lit(rules.NOISE_REASON).alias("reason"),
            "quake_id",
            F.col("mag").alias("magnitude"),
            "payload",
            F.col("seq").alias("message_id"),
            "processed_ms",
            F.lit(None).cast("string").alias("raw_data"),
            "seq",
        ),
    ).drop("seq")


def malformed_dead_letters(routed: DataFrame, distinct: bool = False) -> DataFrame:
    """Quarantine undecodable records; they carry no payload, so replay never resends them."""
    bad = routed.where(F.col("route") == rules.ROUTE_MALFORMED)
    return _once(
        distinct,
        bad.select(
            F.lit(rules.MALFORMED_REASON).alias("reason"),
            F.lit(None).cast("string").alias("quake_id"),
            F.lit(None).cast("double").alias("magnitude"),
            F.lit(None).cast("string").alias("payload"),
            F.col("seq").alias("message_id"),
            "processed_ms",
            F.col("data").alias("raw_data"),
            "seq",
        ),
    ).drop("seq")


def dead_letters(routed: DataFrame, distinct: bool = False) -> DataFrame:
    """Noise and malformed dead letters, with one schema."""
    return noise_dead_letters(routed, distinct).unionByName(malformed_dead_letters(routed, distinct))


def magnitude_text(mag: Column, mag_type: Column) -> Column:
    """Magnitude as the alert prints it: shortest round-trip decimal, integers without fraction."""
    return F.when(mag_type == "BIGINT", mag.cast("bigint").cast("string")).otherwise(mag.cast("string"))


def significant_alerts(routed: DataFrame, distinct: bool = False) -> DataFrame:
    """One alert per accepted delivery at or above the threshold; repeated deliveries alert again."""
    alerts = routed.where(F.col("alert"))
    return _once(
        distinct,
        alerts.select(
            "seq",
            F.concat(F.lit(rules.ALERT_SUBJECT_PREFIX), magnitude_text(F.col("mag"), F.col("mag_type"))).alias(
                "subject"
            ),
            "quake_id",
            F.col("mag").alias("magnitude"),
            timefmt.iso_text("processed_ms").alias("time"),
        ),
    )


SERVING_COLUMNS = env.FLAT_COLUMNS + ["pipeline_type"]


def flatten_stream(routed: DataFrame) -> DataFrame:
    """The flat serving row of each accepted delivery, with its arrival dt and hour."""
    return distinct_deliveries(
        accepted(routed).select(
            "seq", *env.FLAT_COLUMNS, F.lit("stream").alias("pipeline_type"), "dt", "hour"
        )
    )


# DuckDB statement of the router, over the landed stream_records table: one
# row per distinct seq with its decoded fields, route and alert flag. Other
# reference statements over routed deliveries start with this WITH clause.
ROUTED_DELIVERIES_SQL = """
WITH recs AS (SELECT DISTINCT seq, key, data, processed_ms FROM stream_records),
txt AS (SELECT *, try(decode(from_base64(data))) AS text0 FROM recs),
chk AS (
  SELECT *, text0 IS NOT NULL AND coalesce(try(json_valid(text0)), false)
         AND coalesce(try(json_type(text0)) = 'OBJECT', false) AS ok
  FROM txt
),
fld AS (
  SELECT seq, key, data, processed_ms, ok,
    CASE WHEN ok THEN text0 END AS payload,
    CASE WHEN ok THEN json_extract_string(text0, '$.feature.id') END AS quake_id,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(text0, '$.feature.properties.mag') AS DOUBLE) END AS mag0,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(text0, '$.feature.properties.updated') AS DECIMAL(38, 6)) END AS upd0,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(text0, '$.feature.properties.time') AS DECIMAL(38, 6)) END AS time0,
    CASE WHEN ok THEN json_extract_string(text0, '$.feature.properties.net') END AS net
  FROM chk
),
deliveries AS (
  SELECT seq, key, data, processed_ms, ok, payload, quake_id, net,
    CASE WHEN isnan(mag0) THEN NULL ELSE mag0 END AS mag,
    CASE WHEN upd0 = floor(upd0) THEN CAST(upd0 AS BIGINT) END AS updated_ms,
    CASE WHEN time0 = floor(time0) THEN CAST(time0 AS BIGINT) END AS event_time_ms,
    strftime(epoch_ms(processed_ms), '%Y-%m-%d') AS dt,
    CAST(hour(epoch_ms(processed_ms)) AS VARCHAR) AS hour
  FROM fld
),
routed AS (
  SELECT *,
    CASE WHEN NOT ok THEN 'malformed'
         WHEN quake_id IS NULL OR quake_id = '' THEN 'dropped'
         WHEN mag IS NOT NULL AND mag < 1 THEN 'dead'
         ELSE 'accepted' END AS route
  FROM deliveries
),
routed_deliveries AS (
  SELECT *, route = 'accepted' AND coalesce(mag >= 4.5, false) AS alert FROM routed
)
"""

STREAM_ROUTE_SQL = ROUTED_DELIVERIES_SQL + """
SELECT seq, processed_ms, quake_id, mag, route, alert, dt, hour FROM routed_deliveries
"""

NOISE_DEAD_LETTERS_SQL = ROUTED_DELIVERIES_SQL + """
SELECT 'low_magnitude_noise' AS reason, quake_id, mag AS magnitude, payload, seq AS message_id,
       processed_ms, CAST(NULL AS VARCHAR) AS raw_data
FROM routed_deliveries WHERE route = 'dead'
"""
