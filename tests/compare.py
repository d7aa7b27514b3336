"""Row comparison of Spark results with DuckDB reference results, ignoring order.

Floats are compared with a relative tolerance: rows are aligned on all their other fields and
the float fields of aligned rows must agree to 1e-9.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value != 0 else decimal.Decimal(0)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(sorted((str(k), _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in row) for row in con.sql(sql).fetchall()]


def _exact_part(row):
    return tuple("<float>" if isinstance(v, float) else v for v in row)


def _sort_key(row):
    return tuple((v is None, str(v)) for v in _exact_part(row)) + tuple((v is None, v if isinstance(v, float) else 0.0) for v in row)


def same_rows(got, want) -> tuple[bool, str]:
    if len(got) != len(want):
        return False, f"{len(got)} rows from Spark, {len(want)} from the reference"
    if Counter(got) == Counter(want):
        return True, ""
    if Counter(map(_exact_part, got)) != Counter(map(_exact_part, want)):
        missing = Counter(map(_exact_part, want)) - Counter(map(_exact_part, got))
        extra = Counter(map(_exact_part, got)) - Counter(map(_exact_part, want))
        return False, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
    for a, b in zip(sorted(got, key=_sort_key), sorted(want, key=_sort_key)):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float) and not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12):
                return False, f"{a} differs from {b}"
    return True, ""


def assert_same_rows(df, con, sql, ordered: bool = False):
    """Assert equal multisets (or sequences) of rows."""
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if ordered:
        assert got == want
        return
    ok, why = same_rows(got, want)
    assert ok, why
