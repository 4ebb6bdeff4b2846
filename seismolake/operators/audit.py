"""Audits that hold the stream, the archive and the curated history against each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismolake import rules
from seismolake.operators import curate
from seismolake.operators import route as rt


def _flags(df: DataFrame, **flags: Column) -> DataFrame:
    """Revisions of ``df`` with the given marks."""
    named = F.col("quake_id").isNotNull() & (F.col("quake_id") != "") & F.col("updated_ms").isNotNull()
    return df.where(named).select("quake_id", "updated_ms", *[flag.alias(name) for name, flag in flags.items()])


def revision_fates(features: DataFrame, routed: DataFrame, objects: DataFrame, curated: DataFrame) -> DataFrame:
    """Where every revision that the feed or the stream showed has ended.

    Returns ``quake_id``, ``updated_ms``, ``deliveries`` and ``fate``, the
    first that applies:

    * ``curated``: the curated history holds it;
    * ``uncurated``: the archive holds it in a clean row, not curated yet;
    * ``undelivered``: the feed showed it, the stream never carried it;
    * ``noise``: every delivery was below the noise floor;
    * ``overwritten``: each delivery was replaced within its hour;
    * ``unclean``: what its hours kept breaks the cleaning rules;
    * ``lost``: none of these.

    All sources are one union keyed by revision, reduced by one aggregate
    that combines before the shuffle, so neither a revision delivered very
    often nor one repeated in a table meets in one task.
    """
    yes = F.lit(True)
    fields = ["quake_id", "updated_ms", "mag", "lat", "lon"]
    deliveries = rt.distinct_deliveries(routed.select("seq", "processed_ms", "route", "dt", "hour", *fields))
    last = F.max_by(F.struct(*[f for f in fields if f != "quake_id"]), F.struct("processed_ms", "seq"))
    kept = rt.accepted(deliveries).groupBy("dt", "hour", "quake_id").agg(last.alias("w")).select("quake_id", "w.*")
    in_range = F.lit(True)
    for name, condition in curate.clean_rules():
        if name in ("magnitude", "latitude", "longitude"):
            in_range = in_range & F.coalesce(condition, F.lit(False))

    rows = _flags(features, shown=yes)
    for part in (
        _flags(deliveries, shown=yes, dead=F.col("route") == rules.ROUTE_DEAD),
        _flags(kept, clean=in_range),
        _flags(curate.clean(curate.flatten_batch(objects)), archived=yes),
        _flags(curated, curated=yes),
    ):
        rows = rows.unionByName(part, allowMissingColumns=True)
    per_revision = rows.groupBy("quake_id", "updated_ms").agg(
        F.max("shown").alias("shown"),
        F.count("dead").alias("deliveries"),
        F.min("dead").alias("all_dead"),
        F.max("clean").alias("clean"),
        F.max("archived").alias("archived"),
        F.max("curated").alias("curated"),
    )
    fate = (
        F.when(F.col("curated"), "curated")
        .when(F.col("archived"), "uncurated")
        .when(F.col("deliveries") == 0, "undelivered")
        .when(F.col("all_dead"), "noise")
        .when(F.col("clean").isNull(), "overwritten")
        .when(~F.col("clean"), "unclean")
        .otherwise("lost")
    )
    return per_revision.where("shown").select("quake_id", "updated_ms", "deliveries", fate.alias("fate"))


def alert_outcomes(first_alerts: DataFrame, newest: DataFrame, threshold: float = rules.ALERT_THRESHOLD) -> DataFrame:
    """How each event's first alert compares with its newest curated magnitude, and which events never alerted.

    ``outcome`` is 'missed' for significant events without an alert; with
    one, 'confirmed' or 'overstated' by the final magnitude, 'open' while
    there is none.
    """
    alerts = first_alerts.select("quake_id", F.col("first_processed_ms").alias("first_alert_ms"), F.col("magnitude").alias("alert_mag"))
    both = alerts.join(newest.select("quake_id", F.col("mag").alias("final_mag")), "quake_id", "full_outer")
    significant = (F.col("final_mag") >= threshold) & ~F.isnan("final_mag")
    alerted = F.col("first_alert_ms").isNotNull()
    outcome = (
        F.when(~alerted, "missed").when(F.col("final_mag").isNull(), "open").when(significant, "confirmed").otherwise("overstated")
    )
    rows = both.where(alerted | F.coalesce(significant, F.lit(False)))
    return rows.select("quake_id", "first_alert_ms", "alert_mag", "final_mag", outcome.alias("outcome"))


def coverage_gaps(polls: DataFrame, curated: DataFrame, window_ms: int = rules.HOUR_MS) -> DataFrame:
    """Stretches of time between successful polls that none of them covered, per feed.

    ``polls`` needs feed, polled_at and ``parsed``, whether the body was a
    feature collection. A successful poll covers the ``window_ms`` before it.
    ``failed_polls`` counts the feed's other polls within the gap's two ends;
    ``known_events`` the curated events of the feed's network that happened in
    the gap, found by joining on feed and day.
    """
    at = F.unix_micros("polled_at")
    in_order = Window.partitionBy("feed").orderBy("polled_at", F.col("parsed").desc())
    failed = F.sum((~F.col("parsed")).cast("bigint")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    good = polls.select("feed", "polled_at", "parsed", at.alias("at"), failed.alias("failed")).where("parsed")
    good = good.withColumns({"next": F.lead("at").over(in_order), "failed_then": F.lead("failed").over(in_order)})
    gaps = good.where(F.col("next") - F.col("at") > window_ms * 1000).select(
        "feed", F.col("at").alias("start"), (F.col("next") - window_ms * 1000).alias("end"), (F.col("failed_then") - F.col("failed")).alias("failed_polls")
    )

    day = rules.DAY_MS * 1000
    lengths = [r.n for r in gaps.select(F.length("feed").alias("n")).distinct().collect()]  # of network codes
    events = curated.where("event_time_ms is not null").select("quake_id", (F.col("event_time_ms") * 1000).alias("time")).distinct()
    prefixes = F.array_distinct(F.array(*[F.substring("quake_id", 1, n) for n in lengths])) if lengths else F.array(F.lit(""))
    events = events.select("quake_id", "time", F.explode(prefixes).alias("feed"), F.floor(F.col("time") / day).alias("day"))
    days = F.sequence(F.floor(F.col("start") / day), F.floor(F.col("end") / day))
    found = gaps.withColumn("day", F.explode(days)).join(events, ["feed", "day"]).where("time > start and time < end")
    known = found.groupBy("feed", "start").agg(F.count_distinct("quake_id").alias("known_events"))
    return gaps.join(known, ["feed", "start"], "left").select(
        "feed",
        F.timestamp_micros("start").alias("gap_start"),
        F.timestamp_micros("end").alias("gap_end"),
        "failed_polls",
        F.coalesce("known_events", F.lit(0)).alias("known_events"),
    )
