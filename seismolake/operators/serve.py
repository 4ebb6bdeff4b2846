"""The serving layer: the stream table, the curated table and one view over both.

The view is a bag union: curated history (``pipeline_type='batch'``) and
fresh stream rows (``'stream'``) are not reconciled, so a revision held by
both sides appears twice and counting rows overcounts events. Reports that
need one row per event reconcile explicitly (:func:`latest_per_event`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake import rules
from seismolake.functions import envelope as env
from seismolake.functions import timefmt
from seismolake.operators import route as rt

STREAM_TABLE_COLUMNS = env.FLAT_COLUMNS + ["pipeline_type", "dt", "hour"]
STREAM_TABLE_DDL = (
    "quake_id STRING, mag DOUBLE, place STRING, title STRING, event_time_ms BIGINT, "
    "updated_ms BIGINT, lon DOUBLE, lat DOUBLE, depth_km DOUBLE, pipeline_type STRING, "
    "dt STRING, hour STRING"
)
VIEW_COLUMNS = env.FLAT_COLUMNS + ["event_time", "updated_time", "pipeline_type", "dt", "hour"]

# Object paths the stream table projects: serving/dt=<date>/hour=<0..23>/<name>.
SERVING_PATH = r"^serving/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/hour=(0|[1-9]|1[0-9]|2[0-3])/[^/]+$"
# First day the projection covers.
PROJECTION_START = "2024-01-01"

_BODY_DDL = ", ".join(f"{c} VARIANT" for c in env.FLAT_COLUMNS + ["pipeline_type"])


def visible_serving_objects(objects: DataFrame) -> DataFrame:
    """Objects under a projected partition: a real date from the start day to today (UTC), an unpadded hour."""
    p = F.col("file_path")
    dt = F.regexp_extract(p, SERVING_PATH, 1)
    hour = F.regexp_extract(p, SERVING_PATH, 2)
    day = F.try_to_date(dt, "yyyy-MM-dd")
    today = timefmt.utc_date(F.unix_millis(F.current_timestamp()))
    real = day.isNotNull() & (F.date_format(day, "yyyy-MM-dd") == dt) & (dt >= PROJECTION_START) & (dt <= today)
    return objects.where(p.rlike(SERVING_PATH) & F.coalesce(real, F.lit(False))).withColumns({"dt": dt, "hour": hour})


def parse_serving_body(body: Column) -> dict[str, Column]:
    """The ten data columns of a flat serving body, cast to the table types (numeric text parsed)."""
    b = env.parse_object(body, _BODY_DDL)
    types = {
        "quake_id": "string",
        "mag": "double",
        "place": "string",
        "title": "string",
        "event_time_ms": "bigint",
        "updated_ms": "bigint",
        "lon": "double",
        "lat": "double",
        "depth_km": "double",
        "pipeline_type": "string",
    }
    return {c: env.vget(b[c], "$", t) for c, t in types.items()}


def stream_table_rows(objects: DataFrame) -> DataFrame:
    """Rows the stream table shows for a set of serving objects (file_path, body)."""
    v = visible_serving_objects(objects).withColumn("_b", env.parse_object("body", _BODY_DDL))
    v = v.where(F.col("_b").isNotNull())
    fields = parse_serving_body(F.col("body"))
    return v.select(*[fields[c].alias(c) for c in env.FLAT_COLUMNS + ["pipeline_type"]], "dt", "hour")


def view_projection(rows: DataFrame) -> DataFrame:
    """The view's 14 columns, with both times recomputed as whole-second timestamps."""
    return rows.select(
        *env.FLAT_COLUMNS,
        timefmt.seconds_timestamp("event_time_ms").alias("event_time"),
        timefmt.seconds_timestamp("updated_ms").alias("updated_time"),
        "pipeline_type",
        "dt",
        "hour",
    )


def view_sql(table: str) -> str:
    """:func:`view_projection` of a catalog table as SQL, for a view that outlives the session."""
    times = {"event_time": "event_time_ms", "updated_time": "updated_ms"}
    columns = [f"timestamp_seconds(({times[c]} - {times[c]} % 1000) DIV 1000) AS {c}" if c in times else c for c in VIEW_COLUMNS]
    return f"SELECT {', '.join(columns)} FROM {table}"


def serving_view(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Bag union of the curated table and the stream table, in view column order."""
    return view_projection(batch).unionByName(view_projection(stream))


def objects_in_days(objects: DataFrame, start: str, end: str) -> DataFrame:
    """Serving objects whose path lies in day folders ``start``..``end``, as a path range.

    A range on the path string is pushed into the Parquet scan of the
    object listing, so row groups outside the days are skipped unread.
    """
    lo = f"serving/dt={start}/"
    hi = f"serving/dt={end}0"
    return objects.where((F.col("file_path") >= lo) & (F.col("file_path") < hi))


def projected_scan(rows: DataFrame, start: str, end: str) -> DataFrame:
    """Stream-table rows of days ``start``..``end`` (inclusive) and hours 0..23.

    Expressed as predicates on the partition columns, so on a partitioned
    table they prune directories instead of listing and reading them all.
    """
    hours = [str(h) for h in range(24)]
    return rows.where(F.col("dt").between(start, end) & F.col("hour").isin(hours))


def _count_if(c: Column) -> Column:
    return F.count_if(c).cast("bigint")


def daily_counts(view: DataFrame, threshold: float = rules.ALERT_THRESHOLD) -> DataFrame:
    """Rows, events, revisions, max magnitude and significant rows per (dt, side)."""
    return view.groupBy("dt", "pipeline_type").agg(
        F.count("*").alias("rows"),
        F.count_distinct("quake_id").alias("events"),
        F.count_distinct("quake_id", "updated_ms").alias("revisions"),
        F.max("mag").alias("max_mag"),
        _count_if(F.col("mag") >= threshold).alias("significant"),
    )


def _newest_first(updated: Column) -> Column:
    """Ordering key where a greater updated_ms wins and null counts lowest."""
    return F.struct(updated.isNotNull().alias("known"), F.coalesce(updated, F.lit(0)).alias("ms"))


def latest_per_event(view: DataFrame) -> DataFrame:
    """One current row per event across both sides, plus how many sides hold it.

    Winner: greatest updated_ms (null lowest), then the stream side, then
    the later dt and numeric hour, then the row whose remaining columns sort
    first. Two aggregates, both combined partially before their shuffle:
    the smallest row per (event, side, primary key), then the greatest
    primary key per event.
    """
    v = view.where(F.col("quake_id").isNotNull() & (F.col("quake_id") != ""))
    rest = [c for c in VIEW_COLUMNS if c not in ("dt", "hour", "pipeline_type")]
    primary = F.struct(
        _newest_first(F.col("updated_ms")).alias("rev"),
        (F.col("pipeline_type") == "stream").alias("stream"),
        F.col("dt").alias("dt"),
        F.col("hour").try_cast("int").alias("hour"),
    )
    order = F.struct(*[F.col(c) for c in rest], F.col("hour"))
    level1 = v.groupBy("quake_id", "pipeline_type", primary.alias("_key")).agg(
        F.min_by(F.struct(*VIEW_COLUMNS), order).alias("r")
    )
    win = level1.groupBy("quake_id").agg(
        F.max_by("r", "_key").alias("r"), F.count_distinct("pipeline_type").cast("int").alias("sides")
    )
    return win.select(*[F.col(f"r.{c}").alias(c) for c in VIEW_COLUMNS], "sides")


def recent_significant(view: DataFrame, start: str, end: str, threshold: float = rules.ALERT_THRESHOLD) -> DataFrame:
    """Significant events of the view in a dt window, newest revision each.

    The place comes from a row with the greatest updated_ms; among those the
    smallest place, nulls last. Per (event, revision) partial results are
    reduced per event, so no event's rows are gathered in one task.
    """
    v = view.where(
        F.col("dt").between(start, end)
        & (F.col("mag") >= threshold)
        & F.col("quake_id").isNotNull()
        & (F.col("quake_id") != "")
    )
    per_rev = v.groupBy("quake_id", _newest_first(F.col("updated_ms")).alias("_rev")).agg(
        F.max("mag").alias("max_mag"),
        F.max("updated_ms").alias("updated_ms"),
        F.min("event_time").alias("event_time"),
        F.min("place").alias("place"),
        F.count("*").alias("rows"),
    )
    return per_rev.groupBy("quake_id").agg(
        F.max("max_mag").alias("max_mag"),
        F.max("updated_ms").alias("updated_ms"),
        F.min("event_time").alias("event_time"),
        F.max_by("place", "_rev").alias("place"),
        F.sum("rows").cast("bigint").alias("rows"),
    )


def side_overlap(view: DataFrame) -> DataFrame:
    """Revisions held only by batch, only by stream, or by both, with their view rows."""
    v = view.where(F.col("quake_id").isNotNull() & (F.col("quake_id") != "") & F.col("updated_ms").isNotNull())
    per_rev = v.groupBy("quake_id", "updated_ms").agg(
        F.max((F.col("pipeline_type") == "batch").cast("int")).alias("_b"),
        F.max((F.col("pipeline_type") == "stream").cast("int")).alias("_s"),
        F.count("*").alias("_rows"),
    )
    side = (
        F.when((F.col("_b") == 1) & (F.col("_s") == 1), F.lit("both"))
        .when(F.col("_b") == 1, F.lit("batch_only"))
        .when(F.col("_s") == 1, F.lit("stream_only"))
    )
    return (
        per_rev.withColumn("side", side)
        .where(F.col("side").isNotNull())
        .groupBy("side")
        .agg(F.count("*").alias("revisions"), F.sum("_rows").cast("bigint").alias("rows"))
    )


def state_curated_drift(state: DataFrame, history: DataFrame) -> DataFrame:
    """Events whose stored state carries another revision than the curated history's newest."""
    payload = env.parse_document("payload")
    s = state.select("quake_id", env.integral_long(payload, "$.feature.properties.updated").alias("state_updated_ms"))
    c = history.groupBy("quake_id").agg(F.max("updated_ms").alias("curated_updated_ms"))
    j = s.join(c, "quake_id")
    differs = ~F.col("state_updated_ms").eqNullSafe(F.col("curated_updated_ms"))
    older = F.when(
        F.col("state_updated_ms").isNull() & F.col("curated_updated_ms").isNotNull(), F.lit(True)
    ).otherwise(F.coalesce(F.col("state_updated_ms") < F.col("curated_updated_ms"), F.lit(False)))
    return j.where(differs).select("quake_id", "state_updated_ms", "curated_updated_ms", older.alias("state_is_older"))


def zone_consistency(raw_objects: DataFrame, serving_objects: DataFrame) -> DataFrame:
    """Zone keys present in only one zone, or in both with differing flat contents."""
    keys = ["quake_id", "mag", "updated_ms", "lon", "lat", "depth_km"]
    r = raw_objects.select(F.regexp_replace("file_path", "^raw/", "").alias("zone_key"), "body")
    r_env = env.parse_object("body")
    r_fields = env.feature_fields(r_env["feature"], integral_times=False)
    r = r.select("zone_key", F.struct(*[r_fields[k].alias(k) for k in keys]).alias("rv"), F.lit(True).alias("in_raw"))
    s = serving_objects.select(F.regexp_replace("file_path", "^serving/", "").alias("zone_key"), "body")
    s_fields = parse_serving_body(F.col("body"))
    s = s.select("zone_key", F.struct(*[s_fields[k].alias(k) for k in keys]).alias("sv"), F.lit(True).alias("in_serving"))
    j = r.join(s, "zone_key", "full_outer")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(f"rv.{k}").eqNullSafe(F.col(f"sv.{k}"))
    status = (
        F.when(F.col("in_serving").isNull(), F.lit("raw_only"))
        .when(F.col("in_raw").isNull(), F.lit("serving_only"))
        .when(~same, F.lit("mismatch"))
    )
    return j.select("zone_key", status.alias("status")).where(F.col("status").isNotNull())


def curated_partition_counts(table: DataFrame) -> DataFrame:
    """Rows, revisions, events and max magnitude per registered (dt, hour) partition."""
    return table.groupBy("dt", "hour").agg(
        F.count("*").alias("rows"),
        F.count_distinct("quake_id", "updated_ms").alias("revisions"),
        F.count_distinct("quake_id").alias("events"),
        F.max("mag").alias("max_mag"),
    )


def _digits_as_int(text: Column) -> Column:
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("int"))


def curated_coverage_gaps(routed: DataFrame, history: DataFrame) -> DataFrame:
    """Arrival hours with accepted stream deliveries but no curated rows, to find missed curation runs.

    Curated hour text can be zero-padded, so hours are compared as numbers;
    curated rows whose hour is not a string of digits cover no hour. Both sides are
    reduced to one row per (dt, hour) before the anti join, so the join
    works on hour counts, not row counts.
    """
    acc = rt.distinct_deliveries(rt.accepted(routed).select("seq", "quake_id", "dt", "hour"))
    stream_hours = acc.groupBy("dt", "hour").agg(
        F.count("*").alias("deliveries"), F.count_distinct("quake_id").alias("events")
    )
    curated_hours = (
        history.select(F.col("dt").alias("c_dt"), _digits_as_int(F.col("hour")).alias("c_hour"))
        .where(F.col("c_dt").isNotNull() & F.col("c_hour").isNotNull())
        .distinct()
    )
    covered = (stream_hours["dt"] == curated_hours["c_dt"]) & (
        stream_hours["hour"].cast("int") == curated_hours["c_hour"]
    )
    return stream_hours.join(curated_hours, covered, "left_anti")


# DuckDB statement of the coverage gaps, over the landed stream_records and
# curated_history tables (see route.ROUTED_DELIVERIES_SQL).
CURATED_COVERAGE_GAPS_SQL = rt.ROUTED_DELIVERIES_SQL + """,
curated_hours AS (
  SELECT DISTINCT dt AS c_dt,
    CASE WHEN regexp_full_match(hour, '[0-9]+') THEN TRY_CAST(hour AS INTEGER) END AS c_hour
  FROM curated_history
)
SELECT dt, hour, count(*) AS deliveries, count(DISTINCT quake_id) AS events
FROM routed_deliveries r
WHERE route = 'accepted' AND NOT EXISTS (
  SELECT 1 FROM curated_hours c WHERE c.c_dt = r.dt AND c.c_hour = CAST(r.hour AS INTEGER)
)
GROUP BY dt, hour
"""
