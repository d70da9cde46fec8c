"""Helpers to compare Spark results with DuckDB SQL and with plain Python."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


_DUCK_TYPES = {
    "VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "BOOLEAN": "boolean",
    "TIMESTAMP WITH TIME ZONE": "timestamp", "TIMESTAMP": "timestamp", "DOUBLE[]": "array<double>",
    "VARCHAR[]": "array<string>",
}


def duck_types(sql: str, data_dir: str) -> list[str]:
    """Spark type names of the SQL result's columns."""
    con = _connect(data_dir)
    described = con.execute(f"DESCRIBE {sql}").fetchall()
    return [_DUCK_TYPES.get(str(row[1]), str(row[1])) for row in described]


def _connect(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL over the folder's Parquet tables, each registered as a view."""
    con = _connect(data_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6g}"))
        elif isinstance(v, tuple):
            out.append((2, repr(_sort_key(v))))
        else:
            out.append((3, repr(v)))
    return out


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list, expected: list, rel: float = 1e-6, abs_tol: float = 1e-6) -> None:
    """Order-insensitive comparison with a float tolerance."""
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i} widths differ: {x} vs {y}"
        assert all(_close(p, q, rel, abs_tol) for p, q in zip(x, y)), f"row {i} differs:\n {x}\n {y}"


def assert_matches_sql(df, sql: str, data_dir: str, rel: float = 1e-6, abs_tol: float = 1e-6) -> None:
    """A Spark DataFrame equals the SQL's rows, with the same column names."""
    names, expected = duck_rows(sql, data_dir)
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    spark_types = [f.dataType.simpleString() for f in df.schema.fields]
    assert spark_types == duck_types(sql, data_dir), f"types differ: {spark_types}"
    assert_same_rows([tuple(r) for r in df.collect()], expected, rel, abs_tol)


def exact_polyfit(xs, ys, degree: int) -> list[float]:
    """Least-squares polynomial coefficients, highest power first, in exact arithmetic."""
    from fractions import Fraction

    size = degree + 1
    rows = [[Fraction(int(x)) ** k for k in range(size)] for x in xs]
    target = [Fraction(float(y)) for y in ys]
    a = [[sum(r[i] * r[j] for r in rows) for j in range(size)] for i in range(size)]
    b = [sum(r[i] * t for r, t in zip(rows, target)) for i in range(size)]
    for k in range(size):
        for i in range(k + 1, size):
            f = a[i][k] / a[k][k]
            for j in range(k, size):
                a[i][j] -= f * a[k][j]
            b[i] -= f * b[k]
    sol = [Fraction(0)] * size
    for i in reversed(range(size)):
        sol[i] = (b[i] - sum(a[i][j] * sol[j] for j in range(i + 1, size))) / a[i][i]
    return [float(v) for v in reversed(sol)]
