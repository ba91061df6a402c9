"""Compare Spark results with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter
from decimal import Decimal, InvalidOperation

import duckdb
import numpy as np
from pyspark.sql import Row

TABLES = ["app_log", "db_changes", "rule_changes", "base_dic", "segment_words"]
_NUMBER = re.compile(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, numeric_text: bool = False):
    """A hashable, order-free form of a value from either engine."""
    if v is None:
        return None
    if isinstance(v, Row):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return ("{}", tuple(sorted(((str(k), norm(x, numeric_text)) for k, x in v.items()), key=repr)))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x, numeric_text) for x in v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, (float, np.floating)):
        return round(float(v), 9)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, str) and numeric_text and _NUMBER.match(v):
        try:
            return Decimal(v).normalize()
        except InvalidOperation:
            return v
    return v


def spark_rows(df, numeric_text=False, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return Counter(tuple(norm(r[c], numeric_text) for c in cols) for r in df.select(*cols).collect())


def duck_rows(con, sql, numeric_text=False, drop=()):
    rel = con.sql(sql)
    cols = [c for c in rel.columns if c not in drop]
    idx = [rel.columns.index(c) for c in cols]
    return Counter(tuple(norm(r[i], numeric_text) for i in idx) for r in rel.fetchall())


def diff(spark_df, con, sql, numeric_text=False, drop=(), limit=5):
    """Return a short description of differences, or '' when the rows match."""
    a = spark_rows(spark_df, numeric_text, drop)
    b = duck_rows(con, sql, numeric_text, drop)
    if a == b:
        return ""
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return (f"spark {sum(a.values())} rows, sql {sum(b.values())} rows\n"
            f"only in spark: {only_a}\nonly in sql: {only_b}")
