"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["source_files", "test_outcomes", "bench_timings", "action_log", "questions",
          "lang_mappings", "idiom_rules", "sample_values", "action_effects",
          "world_variables", "metric_defs", "action_catalogue"]


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp,)) or type(v).__name__ == "datetime64":
        v = pd.Timestamp(v)
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return ("ts", v.value)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        items = v.tolist()
        if not isinstance(items, (list, tuple)):
            return _norm_value(items)
        return tuple(_norm_value(x) for x in items)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if isinstance(v, bytearray):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def _close(a, b) -> bool:
    """Equal values, with floats equal to a relative 1e-9 (absolute 1e-9 near zero)."""
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        vals = []
        for x in rec:
            if isinstance(x, pd.Timestamp) or (hasattr(x, "dtype") and "datetime" in str(getattr(x, "dtype", ""))):
                x = pd.Timestamp(x)
            try:
                if x is pd.NaT:
                    x = None
            except TypeError:
                pass
            vals.append(_norm_value(x))
        out.append(tuple(vals))
    return sorted(out, key=lambda r: tuple((v is None, repr(round(v, 4) if isinstance(v, float) else v)) for v in r))


def assert_same(spark_df, base: str, sql: str, columns: list[str] | None = None):
    """The Spark rows equal the DuckDB rows as multisets (floats to 6 places)."""
    columns = columns or spark_df.columns
    got = rows_of(spark_df.toPandas(), columns)
    want = rows_of(duck(base, sql), columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"first difference:\n spark  {g}\n duckdb {w}"
    return len(got)


def data_dir() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 tables and the odd copy."""
    return os.environ["TEST_DATA_DIR"]
