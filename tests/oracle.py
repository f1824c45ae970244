"""Comparison of a Spark result with an independent DuckDB query over the
same parquet tables."""

from __future__ import annotations

import math
import os
from datetime import timedelta
import duckdb
import pandas as pd

TABLES = (
    "patients", "admissions", "chartevents", "labevents", "outputevents", "microbiologyevents",
    "diagnoses_icd", "param_grid", "fold_scores", "search_trials", "external_scores",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duck(sql: str, base: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timedelta):
        return v.to_pytimedelta()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, list):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, timedelta) and isinstance(b, timedelta):
        return a == b
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_pdf: pd.DataFrame, oracle_pdf: pd.DataFrame, keys: list[str], tol: float = 1e-9) -> None:
    """Same columns, same number of rows, and equal values row by row after
    sorting on ``keys`` (NULL keys sort first on both sides)."""
    assert list(spark_pdf.columns) == list(oracle_pdf.columns), (list(spark_pdf.columns), list(oracle_pdf.columns))
    assert len(spark_pdf) == len(oracle_pdf), (len(spark_pdf), len(oracle_pdf))

    def rows(pdf):
        recs = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
        idx = [list(pdf.columns).index(k) for k in keys]
        return sorted(recs, key=lambda r: tuple((r[i] is not None, r[i] if r[i] is not None else 0) for i in idx))

    a, b = rows(spark_pdf), rows(oracle_pdf)
    cols = list(spark_pdf.columns)
    bad = []
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if not _close(x, y, tol):
                bad.append((c, ra, rb))
                break
    assert not bad, f"{len(bad)} differing rows, first: {bad[0]}"
