"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ["number_feed", "text_lines", "page_titles", "page_links", "page_weights", "matrix_cells"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _scalar(v):
    if v is None or (not isinstance(v, (list, tuple, np.ndarray)) and pd.isna(v)):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(None if x is None else int(x) for x in v)
    if hasattr(v, "as_tuple"):
        return float(v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).value // 1000
    return v


def _normalise(s: pd.Series) -> pd.Series:
    """Timestamps and dates to epoch microseconds, decimals to floats, arrays to tuples."""
    if pd.api.types.is_datetime64_any_dtype(s):
        if getattr(s.dt, "tz", None) is not None:
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        return s.astype("datetime64[us]").astype("int64").astype("float64").where(s.notna())
    if s.dtype == object or str(s.dtype).startswith(("Int", "Float", "boolean", "string")):
        out = s.astype(object).map(_scalar)
        if all(v is None or isinstance(v, (int, float, np.integer, np.floating)) for v in out):
            return pd.to_numeric(out, errors="coerce").astype("float64")
        return out.map(lambda v: None if v is None else repr(v))
    if pd.api.types.is_numeric_dtype(s):
        return s.astype("float64")
    return s.astype(object)


def compare(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-12) -> str | None:
    """None when both frames hold the same rows as multisets, else the first difference."""
    if list(got.columns) != list(want.columns):
        return f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    if len(got) == 0:
        return None
    cols = list(got.columns)
    g = {c: _normalise(got[c].reset_index(drop=True)) for c in cols}
    w = {c: _normalise(want[c].reset_index(drop=True)) for c in cols}

    def order(frame):
        keys = []
        for c in reversed(cols):
            s = frame[c]
            if s.dtype == "float64":
                keys.append(np.nan_to_num(s.round(6).to_numpy(), nan=-np.inf))
            else:
                keys.append(s.fillna("").astype(str).to_numpy())
        return np.lexsort(keys)

    go, wo = order(g), order(w)
    for c in cols:
        a, b = g[c].to_numpy()[go], w[c].to_numpy()[wo]
        if g[c].dtype == "float64" and w[c].dtype == "float64":
            ok = np.isclose(a, b, rtol=rel, atol=abs_, equal_nan=True)
        else:
            ok = np.array([x == y or (x is None and y is None) for x, y in zip(a, b)])
        if not ok.all():
            i = int(np.argmin(ok))
            return f"row {i} column {c}: {a[i]!r} vs {b[i]!r}"
    return None
