"""Shared helpers for the tests: data folders, DuckDB views and result comparison."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

SOURCE_TABLES = ["kid_profiles", "boxes", "shop_orders", "line_items", "inventory_units",
                 "return_items", "product_variants", "variant_sizes", "variant_genders", "shots",
                 "property_names", "product_properties", "embeddings"]


def data_dir(scale: str) -> str:
    """Folder of one scale (e.g. 'sf0.01') under TEST_DATA_DIR, which must be set."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            path = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if hasattr(value, "to_pydatetime"):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def _rows(frame: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in frame.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0)
                                           for v in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    rows.sort(key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))
    return df.columns, rows


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    frame = rel.df()
    return list(frame.columns), _rows(frame)


def assert_same(df, con, sql: str) -> None:
    """The Spark result and the SQL result hold the same rows (as a bag) and columns."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    for a, b in zip(s_rows, d_rows):
        assert a == b, (a, b)
