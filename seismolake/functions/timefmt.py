"""Epoch-millisecond clocks turned into partition values and readable text.

All arithmetic is integer and UTC, so results do not depend on the
session time zone and every expression stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seismolake.rules import DAY_MS, HOUR_MS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ms: Column | str) -> Column:
    """'yyyy-MM-dd' of an epoch-millisecond value, in UTC."""
    days = F.floor(_col(ms) / F.lit(DAY_MS)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def utc_hour(ms: Column | str) -> Column:
    """Unpadded UTC hour ('0'..'23') of an epoch-millisecond value."""
    return F.pmod(F.floor(_col(ms) / F.lit(HOUR_MS)), F.lit(24)).cast("int").cast("string")


def hour_bucket(ms: Column | str) -> Column:
    """Hours since the epoch; one value per UTC clock hour."""
    return F.floor(_col(ms) / F.lit(HOUR_MS)).cast("long")


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def _whole_seconds(ms: Column) -> Column:
    """Seconds without their fraction, before 1970 too: -1500 ms are -1 s."""
    return ((ms - ms % F.lit(1000)) / F.lit(1000)).cast("long")


def seconds_text(ms: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of ms integer-divided by 1000 (fraction dropped); null for null."""
    return _clock_text(_whole_seconds(_col(ms)))


def _clock_text(secs: Column) -> Column:
    day = F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int")).cast("string")
    sod = F.pmod(secs, F.lit(86400))
    text = F.concat(
        day,
        F.lit(" "),
        _two(F.floor(sod / 3600)),
        F.lit(":"),
        _two(F.floor(F.pmod(sod, F.lit(3600)) / 60)),
        F.lit(":"),
        _two(F.pmod(sod, F.lit(60))),
    )
    return F.when(secs.isNotNull(), text)


def iso_text(ms: Column | str) -> Column:
    """ISO-8601 'yyyy-MM-ddTHH:mm:ss.ffffff' in UTC without zone suffix.

    The six-digit fraction and its point are left out when it is zero,
    as Python's datetime.isoformat() prints it.
    """
    m = _col(ms)
    base = _clock_text(F.floor(m / F.lit(1000)))
    iso = F.concat(F.substring(base, 1, 10), F.lit("T"), F.substring(base, 12, 8))
    frac_ms = F.pmod(m, F.lit(1000))
    fraction = F.concat(F.lit("."), F.lpad((frac_ms * 1000).cast("string"), 6, "0"))
    return F.when(m.isNotNull(), F.when(frac_ms == 0, iso).otherwise(F.concat(iso, fraction)))


def seconds_timestamp(ms: Column | str) -> Column:
    """TIMESTAMP of ms integer-divided by 1000 (whole seconds); null for null."""
    return F.timestamp_seconds(_whole_seconds(_col(ms)))
