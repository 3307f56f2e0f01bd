"""Order-free comparison of query results with float tolerance."""

import datetime as dt
import math
from decimal import Decimal


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(v)
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.strftime("%Y-%m-%d")
    return v


def _sort_key(t):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in t)


def rows_of(records, columns):
    out = [tuple(norm(r[c]) if isinstance(r, dict) else norm(r[i]) for i, c in enumerate(columns))
           for r in records]
    return sorted(out, key=_sort_key)


def same_row(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, list) and isinstance(y, list):
            if not same_row(x, y):
                return False
        elif isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
            if not math.isclose(x, float(y), rel_tol=1e-9, abs_tol=1e-12):
                return False
        elif isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
            if not math.isclose(float(x), y, rel_tol=1e-9, abs_tol=1e-12):
                return False
        elif x != y:
            return False
    return True


def spark_rows(df):
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    records = [dict(zip(names, r)) for r in data]
    return rows_of(records, columns)


def assert_same(df, con, sql, min_rows=1):
    cols, got = spark_rows(df)
    exp = duck_rows(con, sql, cols)
    assert len(got) >= min_rows, "query returned too few rows to be a meaningful check"
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs duckdb {len(exp)}"
    for a, b in zip(got, exp):
        assert same_row(a, b), f"first difference:\n spark  {a}\n duckdb {b}"
