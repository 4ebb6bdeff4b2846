"""Analytics over the curated revision history.

Most reports start from the newest revision of each event. It is found in
two partial aggregates (one survivor per revision, then the newest revision
per event), so an event with a very long revision history never has to sit
whole in one task. Distance-bounded questions (clusters, foreshocks) are
equi-joins on a 3-D grid of epicentres (see :mod:`seismolake.functions.geo`).
"""

from __future__ import annotations

import itertools
import math
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from seismolake import rules
from seismolake.functions import geo
from seismolake.operators import curate


def newest_revisions(history: DataFrame) -> DataFrame:
    """One row per quake_id: the greatest updated_ms (null lowest), ties as in compaction."""
    survivors = curate.compact_history(history)
    newest = F.struct(F.col("updated_ms").isNotNull(), F.coalesce(F.col("updated_ms"), F.lit(0)))
    per_event = survivors.groupBy("quake_id").agg(F.max_by(F.struct(*curate.CURATED_COLUMNS), newest).alias("r"))
    return per_event.select("r.*")


def seismicity_grid(newest: DataFrame, threshold: float = rules.ALERT_THRESHOLD) -> DataFrame:
    """Events, max magnitude, mean depth and significant events per one-degree cell."""
    cells = newest.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.floor("lat").cast("int").alias("lat_cell"),
        F.floor("lon").cast("int").alias("lon_cell"),
        "mag",
        "depth_km",
    )
    return cells.groupBy("lat_cell", "lon_cell").agg(
        F.count("*").alias("events"),
        F.max("mag").alias("max_mag"),
        F.avg("depth_km").alias("mean_depth_km"),
        F.count_if(F.col("mag") >= threshold).cast("bigint").alias("significant"),
    )


def b_value_by_network(
    newest: DataFrame, completeness: float = 1.0, bin_width: float = 0.1, min_events: int = 50
) -> DataFrame:
    """Maximum-likelihood (Aki-Utsu) b-value per network above the completeness magnitude."""
    net = F.lower(F.substring("quake_id", 1, 2))
    above = newest.where(F.col("mag") >= completeness).select(net.alias("network"), "mag")
    agg = above.groupBy("network").agg(F.count("*").alias("events"), F.avg("mag").alias("mean_mag"))
    b = F.lit(math.log10(math.e)) / (F.col("mean_mag") - F.lit(completeness - bin_width / 2))
    return agg.select("network", "events", "mean_mag", F.when(F.col("events") >= min_events, b).alias("b_value"))


def magnitude_histogram(newest: DataFrame, width: float = 0.5) -> DataFrame:
    """Events per magnitude bin and the cumulative count at or above each bin start.

    The window runs over the bins (a handful of rows), not over events.
    """
    per_unit = 1.0 / width
    bin_start = (F.floor(F.col("mag") * per_unit) / per_unit).cast("double")
    bins = newest.where(F.col("mag").isNotNull()).select(bin_start.alias("bin_start"))
    counts = bins.groupBy("bin_start").agg(F.count("*").alias("events"))
    above = Window.orderBy(F.col("bin_start").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return counts.select("bin_start", "events", F.sum("events").over(above).cast("bigint").alias("cumulative"))


@pandas_udf(StringType())
def normalise_region(text: pd.Series) -> pd.Series:
    """NFC-normalised, stripped, lower-cased region text (Spark has no Unicode normaliser)."""
    return text.map(lambda t: None if t is None else unicodedata.normalize("NFC", t).strip().lower())


def region_of(place: Column) -> Column:
    """Text after the last ', ' of a place, or the whole place."""
    return F.substring_index(place, ", ", -1)


def events_by_region(newest: DataFrame) -> DataFrame:
    """Events, max magnitude and first event time per region named in the place text.

    Events are counted per spelling first; only the spellings are normalised.
    """
    spelled = newest.where(F.col("place").isNotNull()).groupBy(region_of(F.col("place")).alias("spelling")).agg(
        F.count("*").alias("events"), F.max("mag").alias("max_mag"), F.min("event_time_ms").alias("first_event_ms")
    )
    return spelled.groupBy(normalise_region("spelling").alias("region")).agg(
        F.sum("events").alias("events"), F.max("max_mag").alias("max_mag"), F.min("first_event_ms").alias("first_event_ms")
    )


def revision_history(history: DataFrame, bucket_ms: int = rules.DAY_MS) -> DataFrame:
    """Every revision of every event, numbered, with the magnitude change from the previous one.

    Revisions are split into buckets of ``bucket_ms`` of revision time. Each
    bucket is numbered by a window inside (event, bucket); per-bucket counts
    and last magnitudes, a small series per event, carry the numbering and
    the previous magnitude across buckets.
    """
    revs = curate.compact_history(history).where(F.col("updated_ms").isNotNull()).select("quake_id", "updated_ms", "mag")
    revs = revs.withColumn("_b", F.floor(F.col("updated_ms") / F.lit(bucket_ms)).cast("long"))
    per_bucket = revs.groupBy("quake_id", "_b").agg(
        F.count("*").alias("_n"), F.max_by("mag", "updated_ms").alias("_last_mag")
    )
    w = Window.partitionBy("quake_id").orderBy("_b")
    per_bucket = per_bucket.select(
        "quake_id",
        "_b",
        F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lag("_last_mag").over(w).alias("_prev_bucket_mag"),
        F.sum("_n").over(Window.partitionBy("quake_id")).alias("_total"),
    )
    inside = Window.partitionBy("quake_id", "_b").orderBy("updated_ms")
    j = revs.join(per_bucket, ["quake_id", "_b"])
    rn = F.row_number().over(inside)
    prev = F.when(rn == 1, F.col("_prev_bucket_mag")).otherwise(F.lag("mag").over(inside))
    out = j.select(
        "quake_id",
        "updated_ms",
        (F.col("_before") + rn).cast("int").alias("rev_no"),
        "mag",
        prev.alias("prev_mag"),
        F.col("_total").cast("int").alias("revisions"),
    )
    return out.select(
        "quake_id", "updated_ms", "rev_no", "mag", "prev_mag", (F.col("mag") - F.col("prev_mag")).alias("mag_change"), "revisions"
    )


def _located(newest: DataFrame) -> DataFrame:
    return newest.where(F.col("event_time_ms").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())


def foreshock_counts(
    newest: DataFrame,
    threshold: float = rules.ALERT_THRESHOLD,
    radius_km: float = 100.0,
    window_ms: int = rules.WEEK_MS,
) -> DataFrame:
    """Per significant event, earlier events within ``radius_km`` in the preceding ``window_ms``.

    Mainshocks are probed against a grid of all events keyed by (cell,
    time bucket); only the selective mainshock side is replicated to the 27
    neighbour cells and 2 time buckets. The events stream through the join
    and the probes are the side held per key (or broadcast, when adaptive
    execution measures them small), so a crowded cell is never buffered.
    """
    edge = geo.grid_edge(radius_km)
    ev = _located(newest).select(
        F.col("quake_id").alias("f_id"),
        F.col("mag").alias("f_mag"),
        F.col("lat").alias("f_lat"),
        F.col("lon").alias("f_lon"),
        F.col("event_time_ms").alias("f_t"),
        geo.cell_struct(F.col("lat"), F.col("lon"), edge).alias("cell"),
        F.floor(F.col("event_time_ms") / F.lit(window_ms)).cast("long").alias("tb"),
    )
    main = _located(newest).where(F.col("mag") >= threshold).select("quake_id", "mag", "lat", "lon", "event_time_ms")
    probes = main.select(
        "quake_id",
        "lat",
        "lon",
        "event_time_ms",
        F.explode(geo.neighbour_cells(geo.cell_struct(F.col("lat"), F.col("lon"), edge))).alias("cell"),
        F.floor(F.col("event_time_ms") / F.lit(window_ms)).cast("long").alias("_tb"),
    )
    probes = probes.withColumn("tb", F.explode(F.array(F.col("_tb") - 1, F.col("_tb")))).drop("_tb")
    hits = ev.join(probes, ["cell", "tb"]).where(
        (F.col("f_id") != F.col("quake_id"))
        & (F.col("f_t") >= F.col("event_time_ms") - F.lit(window_ms))
        & (F.col("f_t") < F.col("event_time_ms"))
        & (geo.haversine_km(F.col("lat"), F.col("lon"), F.col("f_lat"), F.col("f_lon")) <= radius_km)
    )
    counts = hits.groupBy("quake_id").agg(F.count("*").alias("foreshocks"), F.max("f_mag").alias("max_foreshock_mag"))
    return main.join(counts, "quake_id", "left").select(
        "quake_id", "mag", F.coalesce("foreshocks", F.lit(0)).cast("bigint").alias("foreshocks"), "max_foreshock_mag"
    )


def _cell_bounds(prefix: str = "") -> list[str]:
    return [f"{prefix}{c}_{side}" for c in ("x", "y", "z", "t") for side in ("lo", "hi")]


def _box(prefix: str, side: str) -> list[Column]:
    return [F.col(f"{prefix}{c}_{side}") for c in ("x", "y", "z")]


def clique_cells(newest: DataFrame, radius_km: float, window_ms: int) -> tuple[DataFrame, DataFrame]:
    """Located events keyed by clique cell, and one row per clique cell.

    A clique cell is a fine spatial cell (:func:`geo.clique_edge`) and a time
    bucket of ``window_ms``: any two of its events are within ``radius_km``
    and ``window_ms`` of each other. A cell row carries its smallest
    quake_id (``gid``), its event count and the bounds of its events in
    x, y, z and time.
    """
    edge = geo.clique_edge(radius_km)
    x, y, z = geo.cartesian(F.col("lat"), F.col("lon"))
    pts = _located(newest).select(
        F.col("quake_id").alias("id"), "lat", "lon", F.col("event_time_ms").alias("t"), x.alias("x"), y.alias("y"), z.alias("z")
    )
    key = F.struct(
        F.floor(F.col("x") / edge).alias("fx"),
        F.floor(F.col("y") / edge).alias("fy"),
        F.floor(F.col("z") / edge).alias("fz"),
        F.floor(F.col("t") / F.lit(window_ms)).cast("long").alias("tb"),
    )
    pts = pts.withColumn("key", key)
    bounds = [
        (F.min if side == "lo" else F.max)(c).alias(f"{c}_{side}") for c in ("x", "y", "z", "t") for side in ("lo", "hi")
    ]
    cells = pts.groupBy("key").agg(F.min("id").alias("gid"), F.count("*").alias("n"), *bounds)
    return pts, cells


def cell_links(pts: DataFrame, cells: DataFrame, radius_km: float, window_ms: int) -> DataFrame:
    """Pairs (gid, other_gid) of clique cells holding at least one linked pair of events.

    Candidate cells come from a coarse grid twice the clique edge (each
    cell looks at the 27 coarse cells and 3 time buckets around it). The
    cell bounds then settle most candidates: too far apart in space or time
    means no link, entirely within reach means every pair links. For the
    rest, each event of the smaller cell is settled against the other
    cell's bounds the same way, and only what remains is looked up with a
    semi join, which stops at the first linked event. No pair of events is
    ever materialised, so a dense swarm costs at most one lookup per event
    and unsettled neighbour cell.
    """
    reach = geo.chord_km(radius_km)
    far, near = reach * (1 + geo.BOUND_SLACK), reach * (1 - geo.BOUND_SLACK)
    window = F.lit(window_ms)
    coarse = F.struct(
        F.floor(F.col("key.fx") / 2).alias("cx"),
        F.floor(F.col("key.fy") / 2).alias("cy"),
        F.floor(F.col("key.fz") / 2).alias("cz"),
        F.col("key.tb").alias("tb"),
    )
    around = [
        F.struct(
            (F.col("_c.cx") + dx).alias("cx"),
            (F.col("_c.cy") + dy).alias("cy"),
            (F.col("_c.cz") + dz).alias("cz"),
            (F.col("_c.tb") + dt).alias("tb"),
        )
        for dx, dy, dz in itertools.product((-1, 0, 1), repeat=3)
        for dt in (-1, 0, 1)
    ]
    probes = cells.withColumn("_c", coarse).select("key", "gid", "n", *_cell_bounds(), F.explode(F.array(*around)).alias("coarse"))
    targets = cells.withColumn("_c", coarse).select(
        F.col("key").alias("o_key"),
        F.col("gid").alias("o_gid"),
        F.col("n").alias("o_n"),
        *[F.col(c).alias(f"o_{c}") for c in _cell_bounds()],
        F.col("_c").alias("coarse"),
    )
    cand = probes.join(targets, "coarse").where(F.col("gid") < F.col("o_gid"))
    gap = geo.box_gap_km(_box("", "lo"), _box("", "hi"), _box("o_", "lo"), _box("o_", "hi"))
    span = geo.box_span_km(_box("", "lo"), _box("", "hi"), _box("o_", "lo"), _box("o_", "hi"))
    t_gap = F.greatest(F.lit(0), F.col("o_t_lo") - F.col("t_hi"), F.col("t_lo") - F.col("o_t_hi"))
    t_span = F.greatest(F.col("o_t_hi") - F.col("t_lo"), F.col("t_hi") - F.col("o_t_lo"))
    cand = cand.where((gap <= far) & (t_gap <= window))
    settled = (span <= near) & (t_span <= window)
    whole = cand.where(settled).select("gid", "o_gid")

    # Probe from the smaller cell; the target side keeps its key and bounds.
    swap = F.col("n") > F.col("o_n")

    def pick(mine: str, other: str) -> Column:
        return F.when(swap, F.col(other)).otherwise(F.col(mine))

    open_pairs = cand.where(~settled).select(
        "gid",
        "o_gid",
        pick("key", "o_key").alias("key"),
        pick("o_key", "key").alias("t_key"),
        *[pick(f"o_{c}", c).alias(f"t_{c}") for c in _cell_bounds()],
    )
    pt = pts.select(
        "key",
        F.col("lat").alias("p_lat"),
        F.col("lon").alias("p_lon"),
        F.col("t").alias("p_t"),
        F.col("x").alias("p_x"),
        F.col("y").alias("p_y"),
        F.col("z").alias("p_z"),
    )
    per_event = pt.join(open_pairs, "key")
    point = [F.col("p_x"), F.col("p_y"), F.col("p_z")]
    e_gap = geo.box_gap_km(point, point, _box("t_", "lo"), _box("t_", "hi"))
    e_span = geo.box_span_km(point, point, _box("t_", "lo"), _box("t_", "hi"))
    e_t_gap = F.greatest(F.lit(0), F.col("t_t_lo") - F.col("p_t"), F.col("p_t") - F.col("t_t_hi"))
    e_t_span = F.greatest(F.col("t_t_hi") - F.col("p_t"), F.col("p_t") - F.col("t_t_lo"))
    per_event = per_event.where((e_gap <= far) & (e_t_gap <= window))
    event_whole = per_event.where((e_span <= near) & (e_t_span <= window)).select("gid", "o_gid")
    lookups = per_event.where(~((e_span <= near) & (e_t_span <= window)))
    other = pts.select(F.col("key").alias("t_key"), "lat", "lon", "t")
    linked = lookups.alias("p").join(
        other.alias("q"),
        (F.col("p.t_key") == F.col("q.t_key"))
        & (F.abs(F.col("p.p_t") - F.col("q.t")) <= window)
        & (geo.haversine_km(F.col("p.p_lat"), F.col("p.p_lon"), F.col("q.lat"), F.col("q.lon")) <= radius_km),
        "left_semi",
    )
    return whole.union(event_whole).union(linked.select("gid", "o_gid")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach every neighbour above a vertex to the smallest of its closed neighbourhood."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    out = both.join(low, "u").where(F.col("v") > F.col("u"))
    return out.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach every vertex and its lower neighbours to the smallest of them."""
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where(F.col("u") != F.col("v"))
    return moved.union(low.select("u", F.col("m").alias("v"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Every vertex has at most one lower neighbour, and lower neighbours have none."""
    if not edges.groupBy("u").count().where(F.col("count") > 1).isEmpty():
        return False
    return edges.select("v").join(edges.select(F.col("u").alias("v")), "v", "left_semi").isEmpty()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex (column ``id``) with the smallest id of its component.

    ``edges`` has columns ``a`` and ``b``. The large-star and small-star
    rewrites alternate until every component is a star around its smallest
    vertex (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014), which takes O(log^2 n) rounds whatever the component diameter.
    Each rewrite is checkpointed to the session's checkpoint folder to cut
    lineage; per round only two emptiness checks reach the driver.
    """
    e = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where(F.col("u") != F.col("v"))
    e = e.distinct().checkpoint(eager=True)
    while not _is_star_forest(e):
        e = _large_star(e).checkpoint(eager=True)
        e = _small_star(e).checkpoint(eager=True)
    parent = e.select(F.col("u").alias("id"), F.col("v").alias("label"))
    return vertices.join(parent, "id", "left").select("id", F.coalesce("label", "id").alias("label"))


def event_clusters(newest: DataFrame, radius_km: float = 50.0, window_ms: int = rules.DAY_MS) -> DataFrame:
    """Space-time clusters: connected components of "within radius_km and window_ms".

    Clique cells (:func:`clique_cells`) are the vertices, linked by
    :func:`cell_links`; an event's cluster is its cell's component, named by
    the smallest quake_id in it. Cluster sizes are summed per cell, so no
    per-event row meets a per-cluster aggregate. Events with a time but no
    location link to nothing and are clusters of one.
    """
    pts, cells = clique_cells(newest, radius_km, window_ms)
    cells = cells.checkpoint(eager=True)
    links = cell_links(pts, cells, radius_km, window_ms).select(F.col("gid").alias("a"), F.col("o_gid").alias("b"))
    labels = connected_components(cells.select(F.col("gid").alias("id")), links)
    per_cell = cells.select("key", F.col("gid").alias("id"), "n").join(labels, "id")
    sizes = per_cell.groupBy("label").agg(F.sum("n").alias("cluster_size"))
    per_cell = per_cell.join(sizes, "label").select("key", "label", "cluster_size")
    located = pts.select("id", "key").join(per_cell, "key").select(
        F.col("id").alias("quake_id"), F.col("label").alias("cluster_id"), F.col("cluster_size").cast("bigint")
    )
    unplaced = newest.where(
        F.col("event_time_ms").isNotNull() & (F.col("lat").isNull() | F.col("lon").isNull())
    ).select("quake_id", F.col("quake_id").alias("cluster_id"), F.lit(1).cast("bigint").alias("cluster_size"))
    return located.unionByName(unplaced)


# DuckDB statements over the landed curated_history table. NEWEST_REVISIONS_SQL
# is the WITH clause that keeps the newest revision of each event, ties as in
# compaction; the report statements build on it.
NEWEST_REVISIONS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY quake_id
    ORDER BY updated_ms DESC NULLS LAST, dt, TRY_CAST(hour AS INTEGER), hour,
      quake_id NULLS FIRST, mag NULLS FIRST, place NULLS FIRST, title NULLS FIRST,
      event_time_ms NULLS FIRST, updated_ms NULLS FIRST, lon NULLS FIRST, lat NULLS FIRST,
      depth_km NULLS FIRST, event_time NULLS FIRST, updated_time NULLS FIRST, pipeline_type NULLS FIRST
  ) AS rn
  FROM curated_history
),
newest AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
"""

SEISMICITY_GRID_SQL = NEWEST_REVISIONS_SQL + """
SELECT CAST(floor(lat) AS INTEGER) AS lat_cell, CAST(floor(lon) AS INTEGER) AS lon_cell,
  count(*) AS events, max(mag) AS max_mag, avg(depth_km) AS mean_depth_km,
  count(*) FILTER (WHERE mag >= 4.5) AS significant
FROM newest GROUP BY 1, 2
"""

MAGNITUDE_HISTOGRAM_SQL = NEWEST_REVISIONS_SQL + """
SELECT bin_start, events,
  CAST(sum(events) OVER (ORDER BY bin_start DESC) AS BIGINT) AS cumulative
FROM (SELECT floor(mag * 2) / 2 AS bin_start, count(*) AS events FROM newest WHERE mag IS NOT NULL GROUP BY 1)
"""

B_VALUE_BY_NETWORK_SQL = NEWEST_REVISIONS_SQL + """
SELECT network, events, mean_mag,
  CASE WHEN events >= 50 THEN log10(exp(1)) / (mean_mag - (1.0 - 0.05)) END AS b_value
FROM (
  SELECT lower(substr(quake_id, 1, 2)) AS network, count(*) AS events, avg(mag) AS mean_mag
  FROM newest WHERE mag >= 1.0 GROUP BY 1
)
"""
