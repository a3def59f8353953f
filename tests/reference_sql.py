"""Compare Spark results with DuckDB SQL over the same raw exports."""

import decimal
import math
import numbers

import duckdb

from ordersight.schemas import RAW_SCHEMAS


def duck(raw_dir: str):
    con = duckdb.connect()
    for t in RAW_SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, numbers.Number)):
        return repr(round(float(v), 6) + 0.0)
    if hasattr(v, "asDict"):
        return str(tuple(_norm_value(x) for x in v))
    return str(v)


def rows_of(records) -> list[tuple]:
    return [tuple(_norm_value(v) for v in r) for r in records]


def assert_same(spark_df, sql: str, raw_dir: str, ordered: bool = False):
    """Compare a Spark result with DuckDB SQL over the same raw folder:
    same columns, same rows with multiplicity, and the same order if ``ordered``."""
    got = spark_df.collect()
    cur = duck(raw_dir).execute(sql)
    want = cur.fetchall()
    names = [d[0] for d in cur.description]
    assert spark_df.columns == names
    a, b = rows_of(got), rows_of(want)
    if not ordered:
        def key(r):
            return tuple("" if x is None else str(x) for x in r)
        a, b = sorted(a, key=key), sorted(b, key=key)
    assert a == b
