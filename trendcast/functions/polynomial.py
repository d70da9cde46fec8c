"""Least-squares polynomials as Spark column expressions.

A polynomial trend of degree ``d`` through points ``(x, y)`` is fitted in a
centred and scaled period ``u = (x - center) / scale``. With the moment sums
``S_k = sum(u^k)`` (k = 0..2d) and ``T_k = sum(u^k * y)`` (k = 0..d), the
coefficients ``a`` solve the normal equations ``A a = T`` where
``A[i][j] = S_{i+j}``. The moments come from ordinary Spark aggregates; the
small system is solved here by Gaussian elimination written out as column
expressions, so fitting any number of groups stays one JVM-side plan with no
Python in the data path.

Centring keeps the system well conditioned: for yearly data over 2010-2020
the raw normal matrix of a quadratic has a condition number near 1e24,
the centred and scaled one a few hundred. Raw-period coefficients are derived
only for reporting.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _lit(v: Column | float | int) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def centred(period: Column, center: Column | float, scale: Column | float) -> Column:
    """The period moved to the centre and divided by the scale."""
    return (period.cast("double") - _lit(center)) / _lit(scale)


def window_center_scale(start: Column | int, end: Column | int) -> tuple[Column, Column]:
    """Centre and scale that map a period window onto [-1, 1]."""
    s = _lit(start)
    e = _lit(end)
    return (s + e) / 2.0, F.greatest((e - s) / 2.0, F.lit(1.0))


def solve_normal_equations(
    df: DataFrame,
    power_sums: list[str],
    cross_sums: list[str],
    out: list[str],
    degree: Column | None = None,
) -> DataFrame:
    """Add columns ``out[k]`` holding the least-squares coefficients ``a_k``.

    ``power_sums`` names the 2D+1 columns ``S_0..S_2D`` and ``cross_sums`` the
    D+1 columns ``T_0..T_D``, D being the largest degree. When ``degree`` is
    given, each row is solved at its own degree: rows and columns of the
    system above it are replaced by the identity, so the higher coefficients
    come out as 0. Elimination runs without pivoting, which is stable for the
    symmetric positive definite moment matrix; a singular system gives NULL.
    """
    size = len(cross_sums)
    if len(power_sums) != 2 * size - 1 or len(out) != size:
        raise ValueError("need 2D+1 power sums, D+1 cross sums and D+1 outputs")
    tag = "__ne"
    a = {}
    b = {}
    first = {}
    for i in range(size):
        for j in range(size):
            e = F.col(power_sums[i + j]).cast("double")
            if degree is not None and (i > 0 or j > 0):
                active = (F.lit(i) <= degree) & (F.lit(j) <= degree)
                e = F.when(active, e).otherwise(F.lit(1.0 if i == j else 0.0))
            first[f"{tag}_a{i}_{j}"] = e
            a[i, j] = f"{tag}_a{i}_{j}"
        e = F.col(cross_sums[i]).cast("double")
        if degree is not None and i > 0:
            e = F.when(F.lit(i) <= degree, e).otherwise(F.lit(0.0))
        first[f"{tag}_b{i}"] = e
        b[i] = f"{tag}_b{i}"
    df = df.withColumns(first)
    temp = set(first)
    for k in range(size - 1):
        step = {}
        pivot = F.col(a[k, k])
        new_a = {}
        new_b = {}
        for i in range(k + 1, size):
            factor = F.try_divide(F.col(a[i, k]), pivot)
            for j in range(k + 1, size):
                name = f"{tag}_a{i}_{j}_s{k}"
                step[name] = F.col(a[i, j]) - factor * F.col(a[k, j])
                new_a[i, j] = name
            name = f"{tag}_b{i}_s{k}"
            step[name] = F.col(b[i]) - factor * F.col(b[k])
            new_b[i] = name
        df = df.withColumns(step)
        temp.update(step)
        a.update(new_a)
        b.update(new_b)
    solved: dict[int, Column] = {}
    for i in reversed(range(size)):
        acc = F.col(b[i])
        for j in range(i + 1, size):
            acc = acc - F.col(a[i, j]) * F.col(out[j])
        df = df.withColumn(out[i], F.try_divide(acc, F.col(a[i, i])))
        solved[i] = F.col(out[i])
    return df.drop(*sorted(temp))


def horner(coefficients: list[Column], u: Column) -> Column:
    """Evaluate ``a_0 + a_1 u + ... + a_D u^D`` (coefficients lowest first)."""
    acc = coefficients[-1]
    for c in reversed(coefficients[:-1]):
        acc = c + u * acc
    return acc


def raw_coefficients(
    coefficients: list[Column], center: Column | float, scale: Column | float
) -> list[Column]:
    """Coefficients in the raw period, lowest power first.

    Expands ``sum_k a_k ((x - center) / scale)^k`` into powers of ``x``.
    """
    c0 = _lit(center)
    s = _lit(scale)
    size = len(coefficients)
    out = []
    for j in range(size):
        terms = []
        for k in range(j, size):
            factor = F.lit(float(comb(k, j))) * F.pow(-c0, F.lit(float(k - j))) / F.pow(
                s, F.lit(float(k))
            )
            terms.append(coefficients[k] * factor)
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        out.append(total)
    return out
