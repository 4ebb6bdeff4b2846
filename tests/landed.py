"""The landed tables as DuckDB views."""

from __future__ import annotations

import duckdb

TABLES = [
    "stream_records",
    "feed_polls",
    "dead_letters",
    "replay_acks",
    "raw_archive",
    "serving_files",
    "curated_history",
    "quake_state",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every landed table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
