"""Comparing a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("state_daily", "panel_files", "panel_text", "state_events", "earnings")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.sql(sql).df()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, np.ndarray | list):
        return str([_canon(x) for x in v])
    if isinstance(v, np.bool_ | bool):
        return bool(v)
    if isinstance(v, np.integer):
        v = int(v)
    if isinstance(v, np.floating):
        v = float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, pd.Timestamp | datetime.datetime):
        v = v.to_pydatetime() if isinstance(v, pd.Timestamp) else v
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == datetime.time(0) else v.isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    return str(v)


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for r in pdf.itertuples(index=False):
        out.append(tuple(_canon(None if (not isinstance(v, np.ndarray | list | str) and pd.isna(v)) else v) for v in r))
    return sorted(out, key=lambda row: tuple((0, f"{x:.5g}") if isinstance(x, float) else (1, str(x)) for x in row))


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-6):
    assert spark_df.columns == list(expected.columns)
    got, want = _rows(spark_df.toPandas()), _rows(expected)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want, strict=True):
        for a, b in zip(g, w, strict=True):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
