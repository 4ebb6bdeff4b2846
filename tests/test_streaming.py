"""Streaming jobs end where one uninterrupted batch run ends."""

from __future__ import annotations

import base64
import json
import os
from collections import defaultdict

import pytest

import brute
from seismolake.operators import replay, route
from seismolake.plans import stream_jobs, streaming_jobs


def test_latest_state_stream_equals_batch(spark, sf001):
    streamed = {tuple(r) for r in streaming_jobs.latest_state_stream(spark, sf001).collect()}
    batch = {tuple(r) for r in stream_jobs.latest_state(spark, sf001).collect()}
    assert streamed == batch


def test_alerts_per_hour_stream_equals_brute_force(spark, sf001):
    per_hour = defaultdict(lambda: [0, set(), None])
    for d in brute.deliveries(sf001):
        if d["alert"]:
            h = per_hour[(d["dt"], d["hour"])]
            h[0] += 1
            h[1].add(d["quake_id"])
            h[2] = d["mag"] if h[2] is None else max(h[2], d["mag"])
    want = {k: (v[0], len(v[1]), v[2]) for k, v in per_hour.items()}
    got = {(r.dt, r.hour): (r.alerts, r.events, r.max_magnitude) for r in streaming_jobs.alerts_per_hour_stream(spark, sf001).collect()}
    assert got == want


def list_batches(path):
    return [p for p in os.listdir(path) if p.startswith("batch=")]


RECORDS = "seq BIGINT, key STRING, data STRING, processed_ms BIGINT"
HOUR = 1_772_323_200_000  # an arrival hour begins here


def delivery(seq, minute, quake_id, mag, updated=1):
    """A made-up stream record."""
    feature = {"id": quake_id, "properties": {"mag": mag, "updated": updated}, "geometry": {"coordinates": [1.0, 2.0, 3.0]}}
    data = base64.b64encode(json.dumps({"feature": feature}).encode()).decode()
    return seq, quake_id, data, HOUR + minute * 60_000


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_noise_is_triaged_without_its_payload(spark):
    # Made-up dead letters.
    letters = [(replay.rules.NOISE_REASON, "a", 0.5, '{"feature":{"id":"a"}}', 1, HOUR), ("sink_error", "b", 2.0, '{"feature":{"id":"b"}}', 2, HOUR)]
    dead = spark.createDataFrame(letters, "reason STRING, quake_id STRING, magnitude DOUBLE, payload STRING, message_id BIGINT, processed_ms BIGINT")
    acks = spark.createDataFrame([], "message_id BIGINT")
    whole, short = replay.messages(dead), replay.messages(dead, noise_payloads=False)
    assert ["feature" in r.body for r in short.orderBy("message_id").collect()] == [False, True]
    triaged = [sorted(tuple(r) for r in replay.run_rows(replay.triage(replay.scan(m, acks, False))).collect()) for m in (whole, short)]
    assert triaged[0] == triaged[1] == [(1, "skipped", None, None), (2, "replayed", "b", letters[1][3])]


def test_copies_are_removed_without_sorting_records_before_the_shuffle(spark, sf001):
    before_shuffle = plan_of(stream_jobs.decode_records(spark, sf001)).rsplit("Exchange", 1)[1]
    assert "Aggregate" not in before_shuffle and "Sort" not in before_shuffle
