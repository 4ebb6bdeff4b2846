"""Batch curation of the raw archive into a cleaned revision history.

Steps, each a ``DataFrame -> DataFrame`` function:

1. :func:`path_partitions` recovers ``dt`` and ``hour`` from the object path;
2. :func:`flatten_batch` parses the envelope into typed flat columns;
3. :func:`clean` applies the batch rules (partition, id, magnitude, latitude,
   longitude), in that order;
4. :func:`dedup_revisions` keeps one row per (quake_id, updated_ms);
5. :func:`enrich` adds readable times and the batch tag.

Deduplication is an aggregate (``min_by`` over a survivor ordering), not a
window, so partial aggregation absorbs a revision with very many copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake import rules
from seismolake.functions import envelope as env
from seismolake.functions import timefmt

DT_PATTERN = r"/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/"
HOUR_PATTERN = r"/hour=([0-9]{1,2})/"

CURATED_COLUMNS = [
    "quake_id",
    "mag",
    "place",
    "title",
    "event_time_ms",
    "updated_ms",
    "lon",
    "lat",
    "depth_km",
    "event_time",
    "updated_time",
    "pipeline_type",
    "dt",
    "hour",
]

CURATED_DDL = (
    "quake_id STRING, mag DOUBLE, place STRING, title STRING, event_time_ms BIGINT, "
    "updated_ms BIGINT, lon DOUBLE, lat DOUBLE, depth_km DOUBLE, event_time STRING, "
    "updated_time STRING, pipeline_type STRING, dt STRING, hour STRING"
)


def path_dt(path: Column) -> Column:
    return F.regexp_extract(path, DT_PATTERN, 1)


def path_hour(path: Column) -> Column:
    return F.regexp_extract(path, HOUR_PATTERN, 1)


def path_partitions(objects: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Add ``dt`` and ``hour`` captured from the path ('' when absent; ranges unchecked)."""
    p = F.col(path_col)
    return objects.withColumns({"dt": path_dt(p), "hour": path_hour(p)})


def archive_path_partitions(objects: DataFrame) -> DataFrame:
    """Objects that sit inside a dt/hour partition, with both values."""
    p = path_partitions(objects.select("file_path"))
    return p.where((F.col("dt") != "") & (F.col("hour") != ""))


def zone_objects(zone: DataFrame) -> DataFrame:
    """Raw zone rows (value, dt, hour) as objects of the raw archive, named by their event."""
    feature = env.parse_object("value", "feature STRUCT<id: VARIANT>")["feature"]  # the id is all that is read here
    zone = env.with_parsed(zone, "_id", env.text(feature["id"], "$"))
    path = F.concat(F.lit("raw/dt="), "dt", F.lit("/hour="), "hour", F.lit("/"), "_id", F.lit(".json"))
    return zone.select(path.alias("file_path"), F.col("value").alias("body"))


def flatten_batch(objects: DataFrame) -> DataFrame:
    """Typed flat columns of each archived envelope that is a JSON object; no filtering."""
    parsed = env.with_parsed(path_partitions(objects.select("file_path", "body")), "_env", env.parse_object("body"))
    parsed = parsed.where(F.col("_env").isNotNull())
    fields = env.feature_fields(F.col("_env.feature"), integral_times=False)
    return parsed.select("file_path", *[c.alias(n) for n, c in fields.items()], "dt", "hour")


def clean_rules() -> list[tuple[str, Column]]:
    """Batch cleaning rules in order, each as (name, condition a row must meet)."""
    return [
        ("partition", (F.col("dt") != "") & (F.col("hour") != "")),
        ("id", F.col("quake_id").isNotNull() & (F.col("quake_id") != "")),
        ("magnitude", F.col("mag") >= rules.MIN_BATCH_MAGNITUDE),
        ("latitude", F.col("lat").between(*rules.LAT_BOUNDS)),
        ("longitude", F.col("lon").between(*rules.LON_BOUNDS)),
    ]


def clean(flat: DataFrame) -> DataFrame:
    """Rows that meet every batch rule; a null in a checked column fails it."""
    keep = F.lit(True)
    for _, cond in clean_rules():
        keep = keep & F.coalesce(cond, F.lit(False))
    return flat.where(keep)


def clean_report(flat: DataFrame) -> DataFrame:
    """Rows each rule removes (among rows that passed all earlier rules) and rows left after it."""
    passed = F.lit(True)
    aggs = []
    for name, cond in clean_rules():
        ok = F.coalesce(cond, F.lit(False))
        aggs.append(F.count_if(passed & ~ok).cast("bigint").alias(f"removed_{name}"))
        passed = passed & ok
        aggs.append(F.count_if(passed).cast("bigint").alias(f"remaining_{name}"))
    counts = flat.agg(*aggs)
    rows = [
        F.struct(F.lit(name).alias("rule"), F.col(f"removed_{name}").alias("removed"), F.col(f"remaining_{name}").alias("remaining"))
        for name, _ in clean_rules()
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def survivor_order() -> Column:
    """Earliest dt, then smallest numeric hour, then hour text, then path."""
    return F.struct(F.col("dt"), F.col("hour").try_cast("int"), F.col("hour"), F.col("file_path"))


def dedup_revisions(cleaned: DataFrame) -> DataFrame:
    """One row per (quake_id, updated_ms) - null updated_ms is one group per id - with copies."""
    cols = [c for c in cleaned.columns]
    agg = cleaned.groupBy("quake_id", "updated_ms").agg(
        F.min_by(F.struct(*cols), survivor_order()).alias("s"), F.count("*").alias("copies")
    )
    return agg.select("s.*", "copies")


def enrich(rows: DataFrame) -> DataFrame:
    """Readable event/revision times (UTC, whole seconds) and the batch tag."""
    return rows.withColumns(
        {
            "event_time": timefmt.seconds_text("event_time_ms"),
            "updated_time": timefmt.seconds_text("updated_ms"),
            "pipeline_type": F.lit("batch"),
        }
    )


def curate(objects: DataFrame) -> DataFrame:
    """Raw archive objects to curated rows in the curated table's column order."""
    survivors = dedup_revisions(clean(flatten_batch(objects))).drop("copies", "file_path")
    return enrich(survivors).select(*CURATED_COLUMNS)


def new_revisions(curated: DataFrame, stored: DataFrame) -> DataFrame:
    """Curated rows whose (quake_id, updated_ms) the stored history lacks anywhere (nulls equal).

    The keys of the history meet the rows in a merge join: they grow with
    every run, so they are never collected to be broadcast.
    """
    held = stored.select("quake_id", "updated_ms").hint("merge")
    cond = curated["quake_id"].eqNullSafe(held["quake_id"]) & curated["updated_ms"].eqNullSafe(held["updated_ms"])
    return curated.join(held, cond, "left_anti")


def compact_history(stored: DataFrame) -> DataFrame:
    """One row per (quake_id, updated_ms) of a stored history, in its earliest partition.

    Ties after dt and numeric hour go to the row whose remaining columns
    sort first (nulls first, in table column order); exact repeats collapse.
    """
    rest = [c for c in CURATED_COLUMNS if c not in ("dt", "hour")]
    order = F.struct(F.col("dt"), F.col("hour").try_cast("int"), F.col("hour"), *[F.col(c) for c in rest])
    agg = stored.groupBy("quake_id", "updated_ms").agg(F.min_by(F.struct(*CURATED_COLUMNS), order).alias("s"))
    return agg.select("s.*")


# DuckDB statements over the landed raw_archive and curated_history tables.
ARCHIVE_PATH_PARTITIONS_SQL = r"""
SELECT file_path, dt, hour FROM (
  SELECT file_path,
    regexp_extract(file_path, '/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS dt,
    regexp_extract(file_path, '/hour=([0-9]{1,2})/', 1) AS hour
  FROM raw_archive
) WHERE dt <> '' AND hour <> ''
"""

ENRICH_BATCH_SQL = """
SELECT quake_id, mag, place, title, event_time_ms, updated_ms, lon, lat, depth_km,
  strftime(to_timestamp(event_time_ms // 1000), '%Y-%m-%d %H:%M:%S') AS event_time,
  strftime(to_timestamp(updated_ms // 1000), '%Y-%m-%d %H:%M:%S') AS updated_time,
  'batch' AS pipeline_type, dt, hour
FROM curated_history
"""

CURATED_HISTORY_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY quake_id, updated_ms
    ORDER BY dt, TRY_CAST(hour AS INTEGER), hour,
      quake_id NULLS FIRST, mag NULLS FIRST, place NULLS FIRST, title NULLS FIRST,
      event_time_ms NULLS FIRST, updated_ms NULLS FIRST, lon NULLS FIRST, lat NULLS FIRST,
      depth_km NULLS FIRST, event_time NULLS FIRST, updated_time NULLS FIRST, pipeline_type NULLS FIRST
  ) AS rn
  FROM curated_history
) WHERE rn = 1
"""
