"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import decimal
import os

import duckdb
import pandas as pd

def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for file in os.listdir(data_dir):
        name, kind = os.path.splitext(file)
        if kind == ".parquet":
            path = os.path.join(data_dir, file, "*.parquet") if os.path.isdir(os.path.join(data_dir, file)) else os.path.join(data_dir, file)
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and pd.isna(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (decimal.Decimal, float, int)) and not isinstance(v, bool):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (ValueError, TypeError):
            return v.isoformat()
    return v


def normalise(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def differences(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, tol: float = 1e-4) -> list[str]:
    """Human-readable differences; empty when the results agree."""
    cols = list(spark_pdf.columns)
    missing = [c for c in cols if c not in duck_pdf.columns]
    if missing:
        return [f"columns missing from SQL result: {missing}"]
    a, b = normalise(spark_pdf, cols), normalise(duck_pdf, cols)
    out = []
    if len(a) != len(b):
        out.append(f"row counts differ: spark {len(a)} vs sql {len(b)}")
        sa, sb = set(a), set(b)
        out += [f"only spark: {r}" for r in list(sa - sb)[:5]]
        out += [f"only sql: {r}" for r in list(sb - sa)[:5]]
        return out
    for ra, rb in zip(a, b):
        for x, y, c in zip(ra, rb, cols):
            same = x == y
            if not same and isinstance(x, float) and isinstance(y, float):
                same = abs(x - y) <= tol * max(1.0, abs(y))
            if not same:
                out.append(f"{c}: spark {ra} vs sql {rb}")
                break
        if len(out) >= 5:
            break
    return out
