"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["statement_uploads", "statement_pages", "charge_ledger", "payment_ledger", "charge_batch", "payment_batch"]


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(values):
    return sorted((tuple(_norm(v) for v in r) for r in values), key=_key)


def assert_same(spark_df, con, sql):
    got = rows_of(spark_df.collect())
    want = rows_of(con.execute(sql).fetchall())
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
