"""Values that casts, line breaks and old dates would quietly change. All records are made up."""

from __future__ import annotations

import base64
import datetime

from pyspark.sql import functions as F

from seismolake.functions import envelope, timefmt
from seismolake.operators import inventory, route, serve
from seismolake.sources import tables, zones
from seismolake.session import run_folder


def test_seconds_before_1970_drop_their_fraction(spark):
    rows = spark.createDataFrame([(-1500,), (-1000,), (1999,), (None,)], "ms long")
    got = rows.select(timefmt.seconds_text("ms"), timefmt.seconds_timestamp("ms").cast("long"), timefmt.iso_text("ms")).collect()
    assert [r[0] for r in got] == ["1969-12-31 23:59:59", "1969-12-31 23:59:59", "1970-01-01 00:00:01", None]
    assert [r[1] for r in got] == [-1, -1, 1, None]
    assert got[0][2] == "1969-12-31T23:59:58.500000"


def test_booleans_are_no_numbers_and_the_last_of_repeated_keys_counts(spark, sf0001):
    tables.load(spark, sf0001, "feed_polls")  # sets how JSON is read
    bodies = ['{"a": true}', '{"a": "2.5"}', '{"a": 1, "a": 3}', '{"a": null}', '{"a": 7}']
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    v = envelope.parse_document("body")
    got = rows.select(envelope.number(v, "$.a"), envelope.truncated_long(v, "$.a")).collect()
    assert [tuple(r) for r in got] == [(None, None), (2.5, 2), (3.0, 3), (None, None), (7.0, 7)]


def test_raw_zone_keeps_line_breaks(spark):
    path = run_folder(spark, "raw-zone-test")
    rows = [('{"a":\n1}', "2026-03-01", "5"), ('{"a": 2}', "2026-03-01", "5")]
    zones.write_raw_zone(spark.createDataFrame(rows, "payload string, dt string, hour string"), path)
    assert sorted(r.value for r in zones.read_raw_zone(spark, path).collect()) == sorted(r[0] for r in rows)


def test_state_without_a_curated_revision_is_not_older(spark):
    state = spark.createDataFrame([("e1", '{"feature":{"properties":{"updated":5}}}')], "quake_id string, payload string")
    history = spark.createDataFrame([("e1", None)], "quake_id string, updated_ms long")
    assert [r.state_is_older for r in serve.state_curated_drift(state, history).collect()] == [False]


def test_field_inventory_reaches_every_depth(spark):
    body = '{"a":' * 12 + "1" + "}" * 12
    found = inventory.field_inventory(spark.createDataFrame([("f", body)], "file_path string, body string"))
    assert found.agg(F.max(F.length("path"))).first()[0] == 2 * 12 - 1


def test_only_whole_json_objects_decode_and_bare_numbers_stay(spark, sf0001):
    tables.load(spark, sf0001, "feed_polls")  # sets how JSON is read
    texts = {
        '{"feature":{"id":"e","mag":NaN,"low":-Infinity,"title":"a \\"NaN, b"}}': '{"id":"e","low":-Infinity,"mag":NaN,"title":"a \\"NaN, b"}',
        '{"feature":{"a":1,"a":2}}': '{"a":2}',
        '{"feature":{"a":1}} more': None,
        '{"feature":{"a":1}}]} more': None,
        '{"feature":{"a":1}},{}': None,
        "{'feature':{'a':1}}": None,
        "[]": None,
        "": None,
    }
    rows = [(i, "k", base64.b64encode(t.encode()).decode(), 0) for i, t in enumerate(texts)]
    records = spark.createDataFrame(rows, "seq long, key string, data string, processed_ms long")
    got = [r.feature for r in route.decoded_view(records).orderBy("seq").collect()]
    assert got == list(texts.values())
