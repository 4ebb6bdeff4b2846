"""Plain-Python statements of the routing and flattening rules, for brute-force checks.

These re-derive expected rows one record at a time with the standard
library, independently of the Spark expressions under test.
"""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import json
import math

import duckdb


def decode(data: str):
    """Envelope dict, or None when the data is not base64 of UTF-8 JSON-object text."""
    try:
        raw = base64.b64decode(data, validate=True)
        text = raw.decode("utf-8")
        obj = json.loads(text)
    except (binascii.Error, ValueError, UnicodeDecodeError):
        return None, None
    if not isinstance(obj, dict):
        return None, None
    return obj, text


def as_double(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        f = float(v)
    elif isinstance(v, str):
        try:
            f = float(v.strip())
        except ValueError:
            return None
    else:
        return None
    return None if math.isnan(f) else f


def as_integral(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if v.is_integer() else None
    if isinstance(v, str):
        try:
            f = float(v)
        except ValueError:
            return None
        return int(f) if f.is_integer() else None
    return None


def as_truncated(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) or math.isinf(v) else int(v)
    if isinstance(v, str):
        try:
            f = float(v)
        except ValueError:
            return None
        return None if math.isnan(f) or math.isinf(f) else int(f)
    return None


def _get(obj, *path):
    cur = obj
    for p in path:
        if isinstance(p, int):
            if not isinstance(cur, list) or p >= len(cur):
                return None
            cur = cur[p]
        else:
            if not isinstance(cur, dict):
                return None
            cur = cur.get(p)
    return cur


def flat(feature, integral=True):
    conv = as_integral if integral else as_truncated
    qid = _get(feature, "id")
    if qid is not None and not isinstance(qid, str):
        qid = json.dumps(qid)
    return {
        "quake_id": qid,
        "mag": as_double(_get(feature, "properties", "mag")),
        "place": _get(feature, "properties", "place"),
        "title": _get(feature, "properties", "title"),
        "event_time_ms": conv(_get(feature, "properties", "time")),
        "updated_ms": conv(_get(feature, "properties", "updated")),
        "lon": as_double(_get(feature, "geometry", "coordinates", 0)),
        "lat": as_double(_get(feature, "geometry", "coordinates", 1)),
        "depth_km": as_double(_get(feature, "geometry", "coordinates", 2)),
    }


def utc(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def deliveries(data_dir: str) -> list[dict]:
    """One dict per distinct seq with decoded fields, route and alert, as the router defines them."""
    rows = duckdb.sql(
        f"SELECT DISTINCT seq, key, data, processed_ms FROM read_parquet('{data_dir}/stream_records.parquet')"
    ).fetchall()
    out = []
    for seq, key, data, pms in rows:
        env, text = decode(data)
        rec = {"seq": seq, "key": key, "data": data, "processed_ms": pms, "ok": env is not None, "payload": text}
        feature = env.get("feature") if env else None
        rec["feature"] = feature
        rec.update(flat(feature if isinstance(feature, dict) else {}, integral=True))
        rec["net"] = _get(feature, "properties", "net") if isinstance(feature, dict) else None
        if env is None:
            route = "malformed"
        elif rec["quake_id"] in (None, ""):
            route = "dropped"
        elif rec["mag"] is not None and rec["mag"] < 1:
            route = "dead"
        else:
            route = "accepted"
        rec["route"] = route
        rec["alert"] = route == "accepted" and rec["mag"] is not None and rec["mag"] >= 4.5
        t = utc(pms)
        rec["dt"] = t.strftime("%Y-%m-%d")
        rec["hour"] = str(t.hour)
        out.append(rec)
    return out
