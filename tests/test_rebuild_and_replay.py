"""The backfill from feeds and the dead-letter loop against plain statements of their rules."""

from __future__ import annotations

import json
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import brute
from seismolake import session
from seismolake.operators import replay, serve
from seismolake.plans import backfill_jobs, letter_loop, replay_jobs, stream_jobs
from seismolake.sources import tables


def fed_deliveries(data_dir: str) -> dict:
    """The last accepted feed element per (dt, hour, quake_id), as flat fields."""
    found = {}
    rows = duckdb.sql(f"SELECT polled_at, poll_id, epoch_ms(polled_at) AS ms, body FROM '{data_dir}/feed_polls.parquet' ORDER BY 1, 2").fetchall()
    for _, _, ms, body in rows:
        try:
            features = json.loads(body)["features"] or []
        except (TypeError, ValueError, KeyError):
            continue
        for feature in features:
            if isinstance(feature, dict):
                flat = brute.flat(feature, integral=True)
                if flat["quake_id"] and not (flat["mag"] is not None and flat["mag"] < 1):
                    at = brute.utc(ms)
                    found[at.strftime("%Y-%m-%d"), str(at.hour), flat["quake_id"]] = flat
    return found


def test_backfill_holds_what_the_feeds_showed_last(spark, sf001):
    view = backfill_jobs.backfill_from_feeds(spark, sf001)
    assert view.columns == serve.VIEW_COLUMNS
    rows = view.collect()
    want = fed_deliveries(sf001)
    stream = {(r.dt, r.hour, r.quake_id): (r.mag, r.updated_ms, r.lat) for r in rows if r.pipeline_type == "stream"}
    assert stream == {k: (v["mag"], v["updated_ms"], v["lat"]) for k, v in want.items()}
    revisions = {}
    for (dt, hour, quake_id), v in want.items():
        ok = v["mag"] is not None and v["lat"] is not None and v["lon"] is not None and abs(v["lat"]) <= 90 and abs(v["lon"]) <= 180
        if ok:
            key = (quake_id, v["updated_ms"])
            revisions[key] = min(revisions.get(key, (dt, int(hour))), (dt, int(hour)))
    batch = {(r.quake_id, r.updated_ms): (r.dt, int(r.hour)) for r in rows if r.pipeline_type == "batch"}
    assert batch == revisions and len(rows) == len(stream) + len(batch) > 20
    assert all(r.event_time is None or int(r.event_time.timestamp()) == r.event_time_ms // 1000 for r in rows)


def expected_letters(spark, data_dir: str) -> Counter:
    rows = [("router", r.message_id, r.reason, "skipped", None) for r in stream_jobs.noise_dead_letters(spark, data_dir).collect()]
    rows += [("router", r.message_id, r.reason, "discarded", None) for r in stream_jobs.malformed_dead_letters(spark, data_dir).collect()]
    routes = {r.message_id: r.route for r in replay_jobs.replay_reroute(spark, data_dir).collect()}
    queue = replay_jobs.replay_triage(spark, data_dir).collect()
    rows += [("queue", r.message_id, r.reason, r.action, routes.get(r.message_id)) for r in queue]
    rows += [("replay", i, "low_magnitude_noise", "skipped", None) for i, route in routes.items() if route == "dead"]
    return Counter(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loop_handles_every_letter(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert Counter(map(tuple, letter_loop.dead_letter_loop(spark, data_dir).collect())) == expected_letters(spark, data_dir)


def test_crash_between_send_and_acknowledgement_repeats_nothing(spark, monkeypatch):
    loop = letter_loop.Loop(spark, session.run_folder(spark, "loop-test"))

    def payload(i: int, mag: float) -> str:  # made up for the test
        return json.dumps({"feature": {"id": f"e{i}", "properties": {"mag": mag, "updated": i}}})

    letters = [("queue", i, "sink_error", payload(i, i / 2)) for i in range(12)] + [("queue", 20, "low_magnitude_noise", payload(20, 3.0))]
    letters = spark.createDataFrame(letters, "origin STRING, message_id BIGINT, reason STRING, payload STRING")
    letter_loop.router.append_log(spark.createDataFrame([], letter_loop.router.RECORD_DDL).repartition(1), loop.log)

    def fail(triaged):
        raise RuntimeError("made-up crash after sending")

    with monkeypatch.context() as patch:
        patch.setattr(loop, "acknowledge", fail)
        with pytest.raises(RuntimeError, match="made-up crash"):
            loop.run(letters)
    loop.run(letters)
    loop.run(letters)
    log = spark.read.parquet(loop.log)
    assert log.count() == 24 and log.select("seq").distinct().count() == 12  # sent twice, under the same numbers
    outputs = letter_loop.router.router_outputs(spark, loop.sinks)
    assert outputs["latest_state"].count() == 10 and outputs["alerts"].count() == 3 and outputs["dead_letters"].count() == 2
    report = loop.report()
    assert report.count() == 15 and report.where(F.col("origin") == "replay").count() == 2
    assert loop.pending(report).count() == 0
