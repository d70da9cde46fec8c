"""Trend fitting and forecasting for one series or many groups at once.

A series is a table of period means: one row per (keys..., period) with the
mean ``y`` and the number of raw rows behind it. Models train on these means,
so each period counts once however many rows it has. An empty ``keys`` means
the overall series; the same code fits one series or millions of groups.

Two plans are used:

* ``line_forecasts``: two stacked aggregations (per period, then per group)
  with ``regr_*`` aggregates. One scan, two hash shuffles, no join.
* ``polynomial_rows`` / ``fit_summary``: moments over a window partitioned
  by the group keys, then the normal equations solved as column expressions.
  It gives coefficients, fitted values and residual metrics of any degree in
  one more shuffle, with the fitted rows still grouped for the metrics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendcast.functions.polynomial import (
    centred,
    horner,
    raw_coefficients,
    solve_normal_equations,
)


def coefficient_names(max_degree: int) -> list[str]:
    """Names of the centred coefficient columns, lowest power first."""
    return [f"_a{k}" for k in range(max_degree + 1)]


def _power(u: Column, k: int) -> Column:
    if k == 0:
        return F.lit(1.0)
    acc = u
    for _ in range(k - 1):
        acc = acc * u
    return acc


def line_forecasts(series: DataFrame, keys: Sequence[str], period: str, y: str, n_rows: str,
                   target: int | Column, min_rows: int | Column = 3,
                   min_periods: int | Column = 2, out: str = "predicted_rate") -> DataFrame:
    """Least-squares line through each group's period means, at ``target``.

    A group is fitted only with at least ``min_rows`` raw rows and at least
    ``min_periods`` distinct periods (never fewer than two). The prediction
    is taken in centred form, ``avg(y) + slope * (target - avg(x))``.
    """
    x = F.col(period).cast("double")
    fits = series.groupBy(*keys).agg(
        F.sum(n_rows).alias("_n_rows"),
        F.count(F.lit(1)).alias("_n_periods"),
        F.regr_slope(F.col(y), x).alias("_slope"),
        F.regr_avgx(F.col(y), x).alias("_avgx"),
        F.regr_avgy(F.col(y), x).alias("_avgy"),
    )
    min_rows_c = min_rows if isinstance(min_rows, Column) else F.lit(min_rows)
    min_periods_c = min_periods if isinstance(min_periods, Column) else F.lit(min_periods)
    guard = (F.col("_n_rows") >= min_rows_c) & (F.col("_n_periods") >= F.greatest(min_periods_c, F.lit(2)))
    target_c = target if isinstance(target, Column) else F.lit(target)
    pred = F.col("_avgy") + F.col("_slope") * (target_c.cast("double") - F.col("_avgx"))
    return fits.where(guard & F.col("_slope").isNotNull()).select(
        *keys, target_c.cast("bigint").alias("year"), pred.alias(out)
    )


def polynomial_rows(series: DataFrame, keys: Sequence[str], period: str, y: str,
                    degree: int | Column, center: Column | float, scale: Column | float,
                    train: Column | None = None, max_degree: int | None = None) -> DataFrame:
    """Annotate each series row with its group's fitted polynomial.

    Adds ``_a0.._aD`` (centred coefficients, NULL when the group has fewer
    than degree + 1 training periods), ``_np`` (training periods), ``_u``
    (centred period), ``_train`` and ``_fitted``. ``train`` selects the rows
    the fit uses (all by default); every row gets a fitted value. ``degree``
    may be a column, one degree per group, with ``max_degree`` its bound.
    """
    if isinstance(degree, Column):
        if max_degree is None:
            raise ValueError("a per-row degree needs max_degree")
        big = max_degree
        degree_col = degree
    else:
        big = int(degree)
        degree_col = None
    if big < 0:
        raise ValueError("degree must be at least 0")
    w = Window.partitionBy(*keys)
    df = series.withColumns(
        {"_u": centred(F.col(period), center, scale),
         "_train": (train if train is not None else F.lit(True)) & F.col(y).isNotNull()}
    )
    u = F.col("_u")
    t = F.col("_train")
    moments = {}
    for k in range(2 * big + 1):
        moments[f"_S{k}"] = F.sum(F.when(t, _power(u, k))).over(w)
    for k in range(big + 1):
        moments[f"_T{k}"] = F.sum(F.when(t, _power(u, k) * F.col(y))).over(w)
    moments["_np"] = F.count(F.when(t, F.lit(1))).over(w)
    df = df.withColumns(moments)
    names = coefficient_names(big)
    df = solve_normal_equations(
        df,
        [f"_S{k}" for k in range(2 * big + 1)],
        [f"_T{k}" for k in range(big + 1)],
        names,
        degree=degree_col,
    )
    need = (degree_col if degree_col is not None else F.lit(big)) + F.lit(1)
    df = df.withColumns({n: F.when(F.col("_np") >= need, F.col(n)) for n in names})
    df = df.withColumn("_fitted", horner([F.col(n) for n in names], u))
    return df.drop(*[f"_S{k}" for k in range(2 * big + 1)], *[f"_T{k}" for k in range(big + 1)])


def r_squared(sse: Column, sst: Column, n: Column, largest: Column) -> Column:
    """``1 - sse / sst``, or NULL for a constant series.

    A series counts as constant when its spread is within rounding error of
    its size, ``largest`` being its greatest absolute value.
    """
    return F.when(sst > n * F.pow(F.lit(1e-10) * largest, F.lit(2)), F.lit(1.0) - sse / sst)


def fit_summary(rows: DataFrame, keys: Sequence[str], y: str, max_degree: int,
                n_rows: str | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """One row per group from :func:`polynomial_rows` output.

    Gives the centred coefficients, ``n_periods`` (training periods),
    ``n_rows`` (raw rows behind them, when ``n_rows`` names a count column),
    ``sse``, ``rmse = sqrt(sse / n)`` and ``r2 = 1 - sse / sst`` with NULL r2
    for a constant series. ``carry`` names per-group columns to keep.
    """
    names = coefficient_names(max_degree)
    t = F.col("_train")
    resid = F.col(y) - F.col("_fitted")
    aggs = [F.first(n, ignorenulls=True).alias(n) for n in names]
    aggs += [F.first(c, ignorenulls=True).alias(c) for c in carry]
    aggs += [
        F.count(F.when(t, F.lit(1))).alias("n_periods"),
        F.sum(F.when(t, resid * resid)).alias("sse"),
        (F.var_pop(F.when(t, F.col(y))) * F.count(F.when(t, F.lit(1)))).alias("sst"),
        F.max(F.when(t, F.abs(F.col(y)))).alias("_largest"),
    ]
    if n_rows is not None:
        aggs.append(F.sum(F.when(t, F.col(n_rows))).cast("bigint").alias("n_rows"))
    out = rows.groupBy(*keys).agg(*aggs)
    fitted = F.col(names[0]).isNotNull()
    rmse = F.when(fitted, F.sqrt(F.col("sse") / F.col("n_periods")))
    r2 = F.when(fitted, r_squared(F.col("sse"), F.col("sst"), F.col("n_periods"), F.col("_largest")))
    return out.withColumns({"rmse": rmse, "r2": r2}).drop("_largest")


def raw_coefficient_array(max_degree: int, center: Column | float, scale: Column | float,
                          degree: Column | None = None) -> Column:
    """The fitted polynomial in the raw period, highest power first.

    With a per-row ``degree`` the array holds that degree's d + 1 entries.
    NULL when the fit is NULL.
    """
    names = coefficient_names(max_degree)
    raw = raw_coefficients([F.col(n) for n in names], center, scale)
    arr = F.array(*reversed(raw))
    if degree is not None:
        arr = F.slice(arr, F.lit(max_degree) - degree + F.lit(1), degree + F.lit(1))
    return F.when(F.col(names[0]).isNotNull(), arr)


def expand_years(df: DataFrame, start: int | Column, end: int | Column, name: str = "year") -> DataFrame:
    """One row per year from ``start`` to ``end`` inclusive for every input row.

    Rows whose start is after their end get no years: the horizon never
    counts down.
    """
    s = start if isinstance(start, Column) else F.lit(start)
    e = end if isinstance(end, Column) else F.lit(end)
    years = F.when(s <= e, F.sequence(s.cast("bigint"), e.cast("bigint")))
    return df.withColumn(name, F.explode(years))


def banded_predictions(fits: DataFrame, max_degree: int, center: Column | float,
                       scale: Column | float, z: float | Column, year: str = "year") -> DataFrame:
    """Add ``pred``, ``lower`` and ``upper`` at ``year`` from a fit table.

    The band is ``pred -/+ z * rmse``: the same width every year. It ignores
    parameter uncertainty, so it is narrower than a true prediction interval.
    """
    names = coefficient_names(max_degree)
    u = centred(F.col(year), center, scale)
    pred = horner([F.col(n) for n in names], u)
    zc = z if isinstance(z, Column) else F.lit(float(z))
    return fits.withColumn("pred", pred).withColumns(
        {"lower": F.col("pred") - zc * F.col("rmse"), "upper": F.col("pred") + zc * F.col("rmse")}
    )
