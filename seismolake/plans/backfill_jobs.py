"""Every output rebuilt from landed feed documents alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismolake import session
from seismolake.operators import curate, ingest
from seismolake.plans import curation_jobs, serving_jobs
from seismolake.sources import tables, zones
from seismolake.streaming import router


def backfill_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, route, archive and curate the landed polls; return the serving view over the result.

    Deliveries are numbered in the order in which the polls brought them, so
    "the last one wins" means the same here as on the live stream. Nothing
    that earlier runs stored is read.
    """
    folder = session.run_folder(spark, "backfill")
    log_dir, sinks = f"{folder}/stream_log", router.RouterSinks(f"{folder}/router")
    router.append_log(ingest.arrivals(ingest.envelopes(tables.feed_polls(spark, data_dir))), log_dir)
    router.start_router(spark, log_dir, sinks).awaitTermination()
    archived = curate.zone_objects(router.router_outputs(spark, sinks)["raw_archive"])
    zones.append_curated(curate.curate(archived), f"{folder}/curated")
    curated = curation_jobs.register_curated(spark, folder, f"{folder}/curated")
    return serving_jobs.create_view(spark, curated, serving_jobs.register_stream(spark, folder, sinks.serving))
