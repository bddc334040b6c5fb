"""Row-set comparison between Spark results and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ["property_records", "parcel_features", "assessment_rows", "zip_census", "area_boundaries",
          "geocode_candidates", "lookup_requests"]


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(f"{float(v):.9g}"))
    if isinstance(v, dict):
        return ("l", tuple(_norm(x) for x in v.values()))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def rows_of(records, cols) -> list[tuple]:
    return sorted((tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(cols)) for r in records), key=repr)


def same_rows(spark_df, tables_dir: str, sql: str) -> tuple[bool, str]:
    cols, expected = duck(tables_dir, sql)
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    a, b = rows_of(got, cols), rows_of(expected, cols)
    if a == b:
        return True, ""
    sa, sb = set(a), set(b)
    return False, f"spark {len(a)} rows, duckdb {len(b)}; only spark {list(sa - sb)[:3]}; only duckdb {list(sb - sa)[:3]}"
