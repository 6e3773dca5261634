"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["stations", "probe_readings", "flux_meteo", "site_attributes", "scenes",
          "optical_pixels", "cloud_pixels", "radar_pixels", "thermal_pixels",
          "reanalysis_pixels", "training_table"]


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
        return v.date() if v.time() == datetime.time(0) else v
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _same(a, b, tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, datetime.date) and isinstance(b, datetime.date) and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, tol: float = 1e-9) -> int:
    """Bag equality of rows (order ignored), floats within a relative tolerance."""
    got = spark_df.toPandas()
    want = run_sql(data_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"rows: spark {len(got)} vs sql {len(want)}"
    cols = list(got.columns)

    def key(row):
        return tuple("" if _norm(v) is None else str(round(v, 6)) if isinstance(_norm(v), float)
                     else str(_norm(v)) for v in row)

    g = sorted((tuple(r) for r in got[cols].itertuples(index=False)), key=key)
    w = sorted((tuple(r) for r in want[cols].itertuples(index=False)), key=key)
    for i, (a, b) in enumerate(zip(g, w)):
        for c, x, y in zip(cols, a, b):
            assert _same(x, y, tol), f"row {i} column {c}: spark {x!r} vs sql {y!r}\n{a}\n{b}"
    return len(got)
