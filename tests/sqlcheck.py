"""Compare a Spark job's result with a DuckDB statement over the same tables."""

from __future__ import annotations

import duckdb

TABLES = ["grib_messages", "live_forecast", "gazetteer_lines", "outlook_requests", "watch_points"]


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _normalized(con, view: str) -> str:
    parts = []
    for name, typ, *_ in con.execute(f"DESCRIBE {view}").fetchall():
        q = f'"{name}"'
        if typ == "DOUBLE":
            parts.append(
                f"CASE WHEN CAST({q} AS VARCHAR) IN ('nan', '-nan') THEN 'NaN' ELSE CAST(round({q}, 9) AS VARCHAR) END"
            )
        elif "DOUBLE" in typ:
            parts.append(f"CAST({q} AS VARCHAR)")
        else:
            parts.append(q)
    return ", ".join(parts)


def differences(con, parquet_dir: str, sql: str) -> list[str]:
    """Problems found: column names or types that differ, rows on one side only."""
    con.execute(f"CREATE OR REPLACE VIEW expected AS {sql}")
    con.execute(f"CREATE OR REPLACE VIEW got AS SELECT * FROM read_parquet('{parquet_dir}/*.parquet')")
    e = con.execute("DESCRIBE expected").fetchall()
    g = con.execute("DESCRIBE got").fetchall()
    if [c[0] for c in e] != [c[0] for c in g]:
        return [f"columns: expected {[c[0] for c in e]}, got {[c[0] for c in g]}"]
    out = []
    if [c[1] for c in e] != [c[1] for c in g]:
        out.append(f"types: expected {[c[1] for c in e]}, got {[c[1] for c in g]}")
    se, sg = _normalized(con, "expected"), _normalized(con, "got")
    missing = con.execute(f"SELECT {se} FROM expected EXCEPT ALL SELECT {sg} FROM got LIMIT 3").fetchall()
    extra = con.execute(f"SELECT {sg} FROM got EXCEPT ALL SELECT {se} FROM expected LIMIT 3").fetchall()
    if missing:
        out.append(f"expected but missing: {missing}")
    if extra:
        out.append(f"unexpected: {extra}")
    return out
