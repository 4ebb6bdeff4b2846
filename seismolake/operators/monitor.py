"""Monitoring and analytics over routed stream deliveries.

Inputs are the rows of :func:`seismolake.operators.route.route_records`.
Each report first reduces redelivered copies to one row per ``seq`` on a
narrow projection, then aggregates. Per-event ordering rules (first
arrival, running maxima, bursts) are split into bounded time buckets so a
single event that dominates the stream never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismolake import rules
from seismolake.functions import timefmt
from seismolake.operators import route as rt



def _accepted() -> Column:
    return F.col("route") == rules.ROUTE_ACCEPTED


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def with_id(routed: DataFrame) -> DataFrame:
    """Decodable deliveries with a non-empty id, any route."""
    return routed.where(F.col("route").isin(rules.ROUTE_DEAD, rules.ROUTE_ACCEPTED))


def route_counts(routed: DataFrame) -> DataFrame:
    """One row summarising a routing run."""
    d = rt.distinct_deliveries(routed.select("seq", "route", "alert", "mag", "quake_id", "dt", "hour"))
    return d.agg(
        F.count("*").alias("deliveries"),
        _count_if(F.col("route") == rules.ROUTE_MALFORMED).alias("malformed"),
        _count_if(F.col("route") == rules.ROUTE_DROPPED).alias("dropped"),
        _count_if(F.col("route") == rules.ROUTE_DEAD).alias("dead"),
        _count_if(_accepted()).alias("accepted"),
        _count_if(_accepted() & F.col("mag").isNull()).alias("accepted_null_mag"),
        _count_if(F.col("alert")).alias("alerts"),
        F.count_distinct(F.when(_accepted(), F.col("quake_id"))).alias("state_rows"),
        F.count_distinct(F.when(_accepted(), F.col("dt")), F.col("hour"), F.col("quake_id")).alias("archive_rows"),
    )


def hourly_route_metrics(routed: DataFrame) -> DataFrame:
    """Deliveries by route, alerts and distinct accepted events per arrival hour."""
    d = rt.distinct_deliveries(routed.select("seq", "route", "alert", "quake_id", "dt", "hour"))
    return d.groupBy("dt", "hour").agg(
        F.count("*").alias("deliveries"),
        _count_if(F.col("route") == rules.ROUTE_MALFORMED).alias("malformed"),
        _count_if(F.col("route") == rules.ROUTE_DROPPED).alias("dropped"),
        _count_if(F.col("route") == rules.ROUTE_DEAD).alias("dead"),
        _count_if(_accepted()).alias("accepted"),
        _count_if(F.col("alert")).alias("alerts"),
        F.count_distinct(F.when(_accepted(), F.col("quake_id"))).alias("accepted_events"),
    )


def approx_distinct_events_daily(routed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact deliveries and a HyperLogLog++ estimate of distinct events per arrival day."""
    d = rt.distinct_deliveries(with_id(routed).select("seq", "quake_id", "dt"))
    return d.groupBy("dt").agg(
        F.count("*").alias("deliveries"),
        F.approx_count_distinct("quake_id", rsd).cast("double").alias("approx_events"),
    )


def top_delivered_events(routed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` events with most deliveries (ties: smaller id), ranked 1..n."""
    d = rt.distinct_deliveries(with_id(routed).select("seq", "quake_id", "updated_ms", "mag"))
    per_event = d.groupBy("quake_id").agg(
        F.count("*").alias("deliveries"),
        F.count_distinct("updated_ms").alias("revisions"),
        F.max("mag").alias("max_mag"),
    )
    top = per_event.orderBy(F.col("deliveries").desc(), F.col("quake_id").asc()).limit(n)
    # The window runs over at most n rows that the limit already gathered.
    rank = F.row_number().over(Window.orderBy(F.col("deliveries").desc(), F.col("quake_id").asc()))
    return top.select(rank.alias("rank"), "quake_id", "deliveries", "revisions", "max_mag")


def duplicate_delivery_rate(routed: DataFrame) -> DataFrame:
    """Histogram: how many revisions were delivered ``copies`` times."""
    d = rt.distinct_deliveries(
        with_id(routed).where(F.col("updated_ms").isNotNull()).select("seq", "quake_id", "updated_ms")
    )
    per_rev = d.groupBy("quake_id", "updated_ms").agg(F.count("*").alias("copies"))
    return per_rev.groupBy("copies").agg(F.count("*").alias("revisions"))


def event_first_seen(routed: DataFrame) -> DataFrame:
    """First delivery of each event and its lag behind the event time."""
    d = rt.distinct_deliveries(
        with_id(routed).select("seq", "quake_id", "processed_ms", "event_time_ms", "updated_ms")
    )
    agg = d.groupBy("quake_id").agg(
        F.min_by(F.struct("processed_ms", "event_time_ms"), F.struct("processed_ms", "seq")).alias("f"),
        F.count("*").alias("deliveries"),
        F.count_distinct("updated_ms").alias("revisions"),
    )
    return agg.select(
        "quake_id",
        F.col("f.processed_ms").alias("first_processed_ms"),
        F.col("f.event_time_ms").alias("event_time_ms"),
        (F.col("f.processed_ms") - F.col("f.event_time_ms")).alias("first_lag_ms"),
        "deliveries",
        "revisions",
    )


def prior_max(df: DataFrame, key: str, value: str, bucket_ms: int = 60_000) -> DataFrame:
    """Add ``prior_max``: the greatest ``value`` among earlier rows of the same ``key``.

    Rows are ordered by (processed_ms, seq). Instead of one window over all
    rows of a key, rows are grouped into fixed processing-time buckets:
    a small window over per-bucket maxima gives the maximum before the
    bucket, and a window inside each (key, bucket) gives the rest. Work per
    task is bounded by one key's traffic in one bucket.
    """
    b = df.withColumn("_bucket", F.floor(F.col("processed_ms") / F.lit(bucket_ms)).cast("long"))
    per_bucket = b.groupBy(key, "_bucket").agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(key, "_bucket", F.max("_bmax").over(before).alias("_before_bucket"))
    inside = (
        Window.partitionBy(key, "_bucket")
        .orderBy("processed_ms", "seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    joined = b.join(per_bucket, [key, "_bucket"], "left")
    return joined.withColumn(
        "prior_max", F.greatest(F.col("_before_bucket"), F.max(value).over(inside))
    ).drop("_bucket", "_before_bucket")


def late_deliveries_daily(routed: DataFrame, late_ms: int = rules.HOUR_MS, very_late_ms: int = rules.DAY_MS) -> DataFrame:
    """Late, very late and stale deliveries per arrival day."""
    d = rt.distinct_deliveries(
        with_id(routed)
        .where(F.col("updated_ms").isNotNull())
        .select("seq", "quake_id", "processed_ms", "updated_ms", "dt")
    )
    d = prior_max(d, "quake_id", "updated_ms")
    lag = F.col("processed_ms") - F.col("updated_ms")
    return d.groupBy("dt").agg(
        F.count("*").alias("deliveries"),
        _count_if(lag > late_ms).alias("late"),
        _count_if(lag > very_late_ms).alias("very_late"),
        F.max(lag).alias("max_lag_ms"),
        _count_if(F.col("updated_ms") < F.col("prior_max")).alias("stale"),
    )


def delivery_lag_percentiles(routed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of delivery lag per arrival day (rank error about 1/accuracy)."""
    d = rt.distinct_deliveries(
        with_id(routed)
        .where(F.col("updated_ms").isNotNull())
        .select("seq", "dt", (F.col("processed_ms") - F.col("updated_ms")).cast("double").alias("lag"))
    )
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("dt").agg(F.count("*").alias("n"), q.alias("q")).select(
        "dt", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def route_latency_by_network(routed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Feed freshness: approximate p50/p99 of arrival minus update time per network and arrival day.

    Only accepted deliveries with a known update time count. The quantile
    sketches merge map-side, so a network that carries most of the stream
    is summarised in every task before the shuffle.
    """
    d = rt.distinct_deliveries(
        rt.accepted(routed)
        .where(F.col("updated_ms").isNotNull())
        .select(
            "seq",
            F.col("net").alias("network"),
            "dt",
            (F.col("processed_ms") - F.col("updated_ms")).alias("latency_ms"),
        )
    )
    q = F.percentile_approx(F.col("latency_ms").cast("double"), [0.5, 0.99], accuracy)
    return d.groupBy("network", "dt").agg(
        F.count("*").alias("n"), q.alias("q"), F.max("latency_ms").alias("max_latency_ms")
    ).select(
        "network", "dt", "n", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p99_ms"), "max_latency_ms"
    )


def magnitude_quantiles_approx(routed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate magnitude quantiles of accepted deliveries per network."""
    d = rt.distinct_deliveries(
        rt.accepted(routed).where(F.col("mag").isNotNull()).select("seq", F.col("net").alias("network"), "mag")
    )
    q = F.percentile_approx("mag", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("network").agg(F.count("*").alias("n"), q.alias("q")).select(
        "network", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99")
    )


def stratified_delivery_sample(records: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each delivery independently with probability ``fraction``, decided by a hash
    of (seed, seq): reruns return the same rows and copies of a record agree."""
    scale = 1_000_000
    keep = F.pmod(F.xxhash64(F.lit(seed), F.col("seq")), F.lit(scale)) < F.lit(int(round(fraction * scale)))
    picked = records.where(keep).select(
        "seq", "key", "processed_ms", "data", timefmt.utc_date("processed_ms").alias("dt")
    )
    return rt.distinct_deliveries(picked)


def delivery_volume_anomalies(records: DataFrame, lookback: int = 24, z_min: float = 3.0) -> DataFrame:
    """Arrival hours whose volume exceeds the previous ``lookback`` hours' mean by ``z_min`` sd.

    The hourly series is an aggregate (one row per hour), so the ordered
    window over it is small however large the stream is.
    """
    d = rt.distinct_deliveries(records.select("seq", "processed_ms"))
    hourly = d.groupBy(timefmt.hour_bucket("processed_ms").alias("h")).agg(F.count("*").alias("deliveries"))
    span = hourly.agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi")).alias("h"))
    series = hours.join(hourly, "h", "left").select("h", F.coalesce("deliveries", F.lit(0)).alias("deliveries"))
    prev = Window.orderBy("h").rowsBetween(-lookback, -1)
    stats = series.select(
        "h",
        "deliveries",
        F.count("*").over(prev).alias("_n"),
        F.avg("deliveries").over(prev).alias("mean_prev"),
        F.stddev_pop("deliveries").over(prev).alias("std_prev"),
    )
    z = (F.col("deliveries") - F.col("mean_prev")) / F.col("std_prev")
    out = stats.where((F.col("_n") == lookback) & (F.col("std_prev") > 0)).withColumn("z", z).where(F.col("z") > z_min)
    ms = F.col("h") * F.lit(rules.HOUR_MS)
    return out.select(
        timefmt.utc_date(ms).alias("dt"),
        timefmt.utc_hour(ms).alias("hour"),
        F.col("deliveries").cast("bigint").alias("deliveries"),
        "mean_prev",
        "std_prev",
        "z",
    )


def _coords(feature: Column) -> Column:
    return F.try_variant_get(feature, "$.geometry.coordinates", "array<variant>")


def _is_number(t: Column) -> Column:
    return t.rlike("^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL.*|FLOAT|DOUBLE)$")


def _finite_number_in(feature: Column, path: str, lo: float, hi: float) -> Column:
    t = rt.env.vtype(feature, path)
    v = F.try_variant_get(feature, path, "double")
    return F.coalesce(_is_number(t) & ~F.isnan(v) & (v >= lo) & (v <= hi), F.lit(False))


def feature_quality_report(routed: DataFrame) -> DataFrame:
    """Per arrival day, how many deliveries carry each kind of defect."""
    f = F.col("feature")
    geometry_type = rt.env.vtype(f, "$.geometry")
    no_geometry = geometry_type.isNull() | (geometry_type == "VOID")
    short = F.coalesce(F.size(_coords(f)), F.lit(0)) < 3
    bad_lat = F.col("lat").isNull() | (F.col("lat") < rules.LAT_BOUNDS[0]) | (F.col("lat") > rules.LAT_BOUNDS[1])
    bad_lon = F.col("lon").isNull() | (F.col("lon") < rules.LON_BOUNDS[0]) | (F.col("lon") > rules.LON_BOUNDS[1])
    updated_type = rt.env.vtype(f, "$.properties.updated")
    flags = routed.select(
        "seq",
        "dt",
        (F.col("route") == rules.ROUTE_MALFORMED).alias("undecodable"),
        (F.col("ok") & (F.col("quake_id").isNull() | (F.col("quake_id") == ""))).alias("missing_id"),
        (F.col("ok") & F.col("mag").isNull()).alias("null_mag"),
        (F.col("ok") & F.coalesce(F.col("mag_type") == "STRING", F.lit(False))).alias("text_mag"),
        (F.col("ok") & (no_geometry | short | bad_lat | bad_lon)).alias("bad_coordinates"),
        (F.col("ok") & (updated_type.isNull() | (updated_type == "VOID"))).alias("null_updated"),
    )
    d = rt.distinct_deliveries(flags)
    names = ["undecodable", "missing_id", "null_mag", "text_mag", "bad_coordinates", "null_updated"]
    return d.groupBy("dt").agg(F.count("*").alias("deliveries"), *[_count_if(F.col(n)).alias(n) for n in names])


VALIDATION_CODES = [
    "undecodable",
    "no_feature",
    "no_id",
    "mag_missing",
    "mag_not_number",
    "no_geometry",
    "short_coordinates",
    "lon_range",
    "lat_range",
    "updated_missing",
]


def envelope_violations(routed: DataFrame) -> DataFrame:
    """Every delivery with its list of schema violations, in a fixed code order."""
    f = F.col("feature")
    ok = F.col("ok")
    feature_is_object = F.coalesce(F.schema_of_variant(f).startswith("OBJECT"), F.lit(False))
    body = ok & feature_is_object
    mag_t = F.col("mag_type")
    mag_missing = mag_t.isNull() | (mag_t == "VOID")
    mag_value = F.try_variant_get(f, "$.properties.mag", "double")
    mag_number = _is_number(mag_t) & ~F.isnan(mag_value) & (F.abs(mag_value) < F.lit(float("inf")))
    geometry_type = rt.env.vtype(f, "$.geometry")
    no_geometry = geometry_type.isNull() | (geometry_type == "VOID")
    coords_size = F.coalesce(F.size(_coords(f)), F.lit(0))
    updated_type = rt.env.vtype(f, "$.properties.updated")
    checks = [
        ("undecodable", ~ok),
        ("no_feature", ok & ~feature_is_object),
        ("no_id", body & (F.col("quake_id").isNull() | (F.col("quake_id") == ""))),
        ("mag_missing", body & mag_missing),
        ("mag_not_number", body & ~mag_missing & ~F.coalesce(mag_number, F.lit(False))),
        ("no_geometry", body & no_geometry),
        ("short_coordinates", body & ~no_geometry & (coords_size < 3)),
        ("lon_range", body & ~no_geometry & (coords_size > 0) & ~_finite_number_in(f, "$.geometry.coordinates[0]", *rules.LON_BOUNDS)),
        ("lat_range", body & ~no_geometry & (coords_size > 1) & ~_finite_number_in(f, "$.geometry.coordinates[1]", *rules.LAT_BOUNDS)),
        ("updated_missing", body & (updated_type.isNull() | (updated_type == "VOID"))),
    ]
    violations = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]))
    return rt.distinct_deliveries(routed).withColumn("violations", violations)


def noise_rate_by_network(routed: DataFrame) -> DataFrame:
    """Share of each network's deliveries that the router sends to the dead letters."""
    d = rt.distinct_deliveries(with_id(routed).select("seq", F.col("net").alias("network"), "route", "quake_id"))
    dead = _count_if(F.col("route") == rules.ROUTE_DEAD)
    return d.groupBy("network").agg(
        F.count("*").alias("deliveries"), dead.alias("dead"), F.count_distinct("quake_id").alias("events")
    ).select("network", "deliveries", "dead", (F.col("dead") / F.col("deliveries")).cast("double").alias("noise_rate"), "events")


def network_activity_daily(routed: DataFrame, threshold: float = rules.ALERT_THRESHOLD) -> DataFrame:
    """Accepted events, revisions and significance per network and event day."""
    d = rt.distinct_deliveries(
        rt.accepted(routed).select("seq", F.col("net").alias("network"), "quake_id", "updated_ms", "mag", "event_time_ms")
    )
    d = d.withColumn("event_dt", F.when(F.col("event_time_ms").isNotNull(), timefmt.utc_date("event_time_ms")))
    return d.groupBy("network", "event_dt").agg(
        F.count_distinct("quake_id").alias("events"),
        F.count_distinct("quake_id", "updated_ms").alias("revisions"),
        F.max("mag").alias("max_mag"),
        F.count_distinct(F.when(F.col("mag") >= threshold, F.col("quake_id"))).alias("significant_events"),
    )


def threshold_crossing_revisions(routed: DataFrame, threshold: float = rules.ALERT_THRESHOLD) -> DataFrame:
    """Events whose accepted magnitudes lie on both sides of the alert threshold."""
    d = rt.distinct_deliveries(
        rt.accepted(routed).where(F.col("mag").isNotNull()).select("seq", "quake_id", "mag", "processed_ms")
    )
    agg = d.groupBy("quake_id").agg(
        F.min("mag").alias("min_mag"),
        F.max("mag").alias("max_mag"),
        F.min(F.when(F.col("mag") >= threshold, F.col("processed_ms"))).alias("first_alert_ms"),
        F.min_by("mag", F.struct("processed_ms", "seq")).alias("first_mag"),
    )
    crossed = (F.col("max_mag") >= threshold) & (F.col("min_mag") < threshold)
    direction = F.when(F.col("first_mag") < threshold, F.lit("upgraded")).otherwise(F.lit("downgraded"))
    return agg.where(crossed).select("quake_id", "min_mag", "max_mag", "first_alert_ms", direction.alias("direction"))


def stream_revision_dedup(routed: DataFrame) -> DataFrame:
    """One record per accepted revision, at its first arrival."""
    d = rt.distinct_deliveries(
        rt.accepted(routed)
        .where(F.col("updated_ms").isNotNull())
        .select("seq", "quake_id", "updated_ms", "processed_ms", "mag")
    )
    agg = d.groupBy("quake_id", "updated_ms").agg(
        F.min_by(F.struct("seq", "processed_ms", "mag"), F.struct("processed_ms", "seq")).alias("f"),
        F.count("*").alias("copies"),
        F.max("processed_ms").alias("last_processed_ms"),
    )
    return agg.select(
        "quake_id",
        "updated_ms",
        F.col("f.seq").alias("first_seq"),
        F.col("f.processed_ms").alias("first_processed_ms"),
        F.col("f.mag").alias("mag"),
        "copies",
        "last_processed_ms",
    )


def first_alert_per_event(routed: DataFrame) -> DataFrame:
    """The first alert of each event, with how many alerts it raised in total."""
    d = rt.distinct_deliveries(routed.where(F.col("alert")).select("seq", "quake_id", "processed_ms", "mag"))
    agg = d.groupBy("quake_id").agg(
        F.min_by(F.struct("seq", "processed_ms", "mag"), F.struct("processed_ms", "seq")).alias("f"),
        F.count("*").alias("alert_count"),
        F.max("mag").alias("max_magnitude"),
    )
    return agg.select(
        "quake_id",
        F.col("f.seq").alias("first_seq"),
        F.col("f.processed_ms").alias("first_processed_ms"),
        F.col("f.mag").alias("magnitude"),
        "alert_count",
        "max_magnitude",
    )


def delivery_bursts(routed: DataFrame, gap_ms: int = rules.HOUR_MS) -> DataFrame:
    """Split each event's deliveries into bursts separated by more than ``gap_ms`` of silence.

    Deliveries are first reduced to one row per (event, gap-wide bucket):
    two deliveries in one bucket are less than ``gap_ms`` apart, so a burst
    can only start at a bucket. The ordered window then runs over bucket
    rows, bounded by the time span rather than by the event's traffic.
    """
    d = rt.distinct_deliveries(with_id(routed).select("seq", "quake_id", "processed_ms", "updated_ms"))
    d = d.withColumn("_b", F.floor(F.col("processed_ms") / F.lit(gap_ms)).cast("long"))
    buckets = d.groupBy("quake_id", "_b").agg(
        F.min("processed_ms").alias("_lo"), F.max("processed_ms").alias("_hi"), F.count("*").alias("_n")
    )
    w = Window.partitionBy("quake_id").orderBy("_b")
    starts = F.coalesce(F.col("_lo") - F.lag("_hi").over(w) > gap_ms, F.lit(True))
    buckets = buckets.withColumn("_start", starts.cast("int"))
    buckets = buckets.withColumn("_burst", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    bursts = buckets.groupBy("quake_id", "_burst").agg(
        F.min("_lo").alias("start_ms"), F.max("_hi").alias("end_ms"), F.sum("_n").alias("deliveries")
    )
    revs = (
        d.where(F.col("updated_ms").isNotNull())
        .select("quake_id", "_b", "updated_ms")
        .distinct()
        .join(buckets.select("quake_id", "_b", "_burst"), ["quake_id", "_b"])
        .groupBy("quake_id", "_burst")
        .agg(F.count_distinct("updated_ms").alias("revisions"))
    )
    return bursts.join(revs, ["quake_id", "_burst"], "left").select(
        "quake_id",
        "start_ms",
        "end_ms",
        F.col("deliveries").cast("bigint").alias("deliveries"),
        F.coalesce("revisions", F.lit(0)).cast("bigint").alias("revisions"),
    )


# DuckDB statements of reports over routed deliveries (see route.ROUTED_DELIVERIES_SQL).
ROUTE_COUNTS_SQL = rt.ROUTED_DELIVERIES_SQL + """
SELECT count(*) AS deliveries,
  count(*) FILTER (WHERE route = 'malformed') AS malformed,
  count(*) FILTER (WHERE route = 'dropped') AS dropped,
  count(*) FILTER (WHERE route = 'dead') AS dead,
  count(*) FILTER (WHERE route = 'accepted') AS accepted,
  count(*) FILTER (WHERE route = 'accepted' AND mag IS NULL) AS accepted_null_mag,
  count(*) FILTER (WHERE alert) AS alerts,
  count(DISTINCT quake_id) FILTER (WHERE route = 'accepted') AS state_rows,
  count(DISTINCT (dt, hour, quake_id)) FILTER (WHERE route = 'accepted') AS archive_rows
FROM routed_deliveries
"""

HOURLY_ROUTE_METRICS_SQL = rt.ROUTED_DELIVERIES_SQL + """
SELECT dt, hour, count(*) AS deliveries,
  count(*) FILTER (WHERE route = 'malformed') AS malformed,
  count(*) FILTER (WHERE route = 'dropped') AS dropped,
  count(*) FILTER (WHERE route = 'dead') AS dead,
  count(*) FILTER (WHERE route = 'accepted') AS accepted,
  count(*) FILTER (WHERE alert) AS alerts,
  count(DISTINCT quake_id) FILTER (WHERE route = 'accepted') AS accepted_events
FROM routed_deliveries GROUP BY dt, hour
"""

TOP_DELIVERED_EVENTS_SQL = rt.ROUTED_DELIVERIES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY deliveries DESC, quake_id) AS INTEGER) AS rank, *
FROM (
  SELECT quake_id, count(*) AS deliveries, count(DISTINCT updated_ms) AS revisions, max(mag) AS max_mag
  FROM routed_deliveries WHERE route IN ('dead', 'accepted') GROUP BY quake_id
)
ORDER BY deliveries DESC, quake_id LIMIT 10
"""

DUPLICATE_DELIVERY_RATE_SQL = rt.ROUTED_DELIVERIES_SQL + """
SELECT copies, count(*) AS revisions FROM (
  SELECT quake_id, updated_ms, count(*) AS copies FROM routed_deliveries
  WHERE route IN ('dead', 'accepted') AND updated_ms IS NOT NULL GROUP BY quake_id, updated_ms
) GROUP BY copies
"""

EVENT_FIRST_SEEN_SQL = rt.ROUTED_DELIVERIES_SQL + """
SELECT quake_id,
  min(processed_ms) AS first_processed_ms,
  arg_min(event_time_ms, (processed_ms, seq)) AS event_time_ms,
  min(processed_ms) - arg_min(event_time_ms, (processed_ms, seq)) AS first_lag_ms,
  count(*) AS deliveries,
  count(DISTINCT updated_ms) AS revisions
FROM routed_deliveries WHERE route IN ('dead', 'accepted') GROUP BY quake_id
"""
