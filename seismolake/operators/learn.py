"""Learned views of the catalogue: epicentre zones and a magnitude-revision model.

Both use Spark ML estimators, which train on partitioned data with
distributed aggregation; nothing is collected to the driver except the
fitted model's few coefficients or centres.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake import rules
from seismolake.functions import geo


def _unit_vector(df: DataFrame) -> DataFrame:
    phi, lam = F.radians("lat"), F.radians("lon")
    return df.withColumns({"_x": F.cos(phi) * F.cos(lam), "_y": F.cos(phi) * F.sin(lam), "_z": F.sin(phi)})


def epicenter_zones(newest: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Assign each event to one of ``k`` zones by k-means on epicentres placed on the sphere.

    Clustering unit vectors instead of (lat, lon) keeps zones contiguous
    across the date line and near the poles. Returns each event's zone, the
    zone centre and the great-circle distance to it.
    """
    pts = _unit_vector(newest.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    # Each k-means iteration and the final assignment read the points: checkpoint them once.
    pts = pts.select("quake_id", "lat", "lon", "mag", "_x", "_y", "_z").checkpoint(eager=True)
    feats = VectorAssembler(inputCols=["_x", "_y", "_z"], outputCol="_v").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_v", predictionCol="zone").fit(feats)
    centres = model.clusterCenters()
    spark = newest.sparkSession
    centre_rows = []
    for zone, (x, y, z) in enumerate(centres):
        norm = math.sqrt(x * x + y * y + z * z) or 1.0
        centre_rows.append(
            (zone, math.degrees(math.asin(max(-1.0, min(1.0, z / norm)))), math.degrees(math.atan2(y, x)))
        )
    centre_df = spark.createDataFrame(centre_rows, "zone INT, center_lat DOUBLE, center_lon DOUBLE")
    assigned = model.transform(feats).select("quake_id", "lat", "lon", "mag", F.col("zone").cast("int").alias("zone"))
    # The centre table holds exactly k rows, so broadcasting it is bounded.
    out = assigned.join(F.broadcast(centre_df), "zone")
    return out.select(
        "quake_id",
        "zone",
        "lat",
        "lon",
        "mag",
        "center_lat",
        "center_lon",
        geo.haversine_km(F.col("lat"), F.col("lon"), F.col("center_lat"), F.col("center_lon")).alias("distance_km"),
    )


def first_revisions(routed: DataFrame) -> DataFrame:
    """Per event, the first delivered revision with a magnitude (by processed_ms, seq)."""
    d = routed.where(F.col("route").isin(rules.ROUTE_DEAD, rules.ROUTE_ACCEPTED) & F.col("mag").isNotNull())
    first = F.min_by(
        F.struct("mag", "depth_km", "net", "processed_ms", "event_time_ms", "updated_ms"), F.struct("processed_ms", "seq")
    )
    agg = d.groupBy("quake_id").agg(first.alias("f"), F.count("*").alias("deliveries"))
    return agg.select(
        "quake_id",
        F.col("f.mag").alias("first_mag"),
        F.col("f.depth_km").alias("first_depth_km"),
        F.coalesce(F.col("f.net"), F.lit("")).alias("network"),
        ((F.col("f.processed_ms") - F.col("f.event_time_ms")) / F.lit(60_000.0)).alias("first_lag_min"),
        "deliveries",
    )


def held_out(quake_id: F.Column, test_share: float = 0.2, seed: int = 11) -> F.Column:
    """Deterministic split by a hash of the event id."""
    return F.pmod(F.xxhash64(F.lit(seed), quake_id), F.lit(1000)) < F.lit(int(test_share * 1000))


def magnitude_revision_model(routed: DataFrame, newest: DataFrame) -> DataFrame:
    """Predict each event's final curated magnitude from its first delivered revision.

    The model learns the revision (final minus first magnitude) from the
    first magnitude, the depth (clamped to -10..700 km), the log of the
    delivery lag and the network (one-hot). Most revisions are zero and a
    few are large, so the fit uses a Huber loss, which follows the bulk and
    is not dragged by the rare large corrections. It is fitted on a
    hash-chosen 80 % of events; every event gets a prediction and a
    ``held_out`` flag, so accuracy is measured on events the model never
    saw. The baseline is the first magnitude itself (a revision of zero).
    """
    data = first_revisions(routed).join(
        newest.select("quake_id", F.col("mag").alias("final_mag")), "quake_id"
    ).where(F.col("final_mag").isNotNull())
    data = data.withColumns(
        {
            "_depth": F.least(F.greatest(F.coalesce("first_depth_km", F.lit(0.0)), F.lit(-10.0)), F.lit(700.0)),
            "_log_lag": F.log1p(F.greatest(F.coalesce("first_lag_min", F.lit(0.0)), F.lit(0.0))),
            "_revision": F.col("final_mag") - F.col("first_mag"),
            "held_out": held_out(F.col("quake_id")),
        }
    )
    # One row per event, read by every pipeline stage and by the scoring:
    # checkpoint it so the stream is decoded once, not once per pass.
    data = data.checkpoint(eager=True)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="network", outputCol="_net_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["_net_idx"], outputCols=["_net_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=["first_mag", "_depth", "_log_lag", "_net_vec"], outputCol="_features"),
            LinearRegression(featuresCol="_features", labelCol="_revision", predictionCol="_predicted_revision", loss="huber"),
        ]
    )
    model = pipeline.fit(data.where(~F.col("held_out")))
    scored = model.transform(data)
    predicted = (F.col("first_mag") + F.col("_predicted_revision")).cast("double")
    return scored.select("quake_id", "network", "first_mag", "final_mag", predicted.alias("predicted_mag"), "held_out")
