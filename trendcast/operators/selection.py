"""Choosing a forecast model per series by its errors on years it has not seen.

Four candidates, simplest first: ``last`` (value of the latest training year),
``mean``, ``linear`` and ``poly2`` (least-squares line and quadratic). Each test
year is forecast from the series' earlier years alone, earlier test years
included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendcast.functions.polynomial import centred, horner, solve_normal_equations

CANDIDATES = ("last", "mean", "linear", "poly2")
#: An rmse this close to the lowest counts as equal; the simplest such model is taken.
TIE = 1e-6


def candidate_forecasts(series: DataFrame, keys: Sequence[str], period: str, y: str, origins: Sequence[int]) -> DataFrame:
    """Every candidate's forecast of each origin year from the earlier years of its series.

    ``series`` holds one row per ``keys`` and period. Each of its rows trains
    the origins after it, so growing training windows cost one grouping, not
    one pass each. Columns: ``origin``, ``observed`` (the series' own value
    then, if any), ``n_train`` and one column per candidate, NULL with too few
    training years (1, 1, 2 and 3).
    """
    later = F.filter(F.array(*map(F.lit, origins)), lambda o: o >= F.col(period))
    rows = series.select(*keys, period, y, F.explode(later).alias("origin"))
    train = F.col(period) < F.col("origin")
    # Years are counted from a fixed one, so that sums of their powers are exact.
    zero = float(min(origins))
    u, v = centred(F.col(period), zero, 1.0), F.col(y)
    powers = [F.lit(1.0), u, u * u, u * u * u, u * u * u * u]
    fits = rows.groupBy(*keys, "origin").agg(
        F.max(F.when(~train, v)).alias("observed"),
        F.count_if(train).alias("n_train"),
        F.max_by(F.when(train, v), F.when(train, F.col(period))).alias("last"),
        F.avg(F.when(train, v)).alias("mean"),
        F.regr_slope(F.when(train, v), u).alias("_slope"),
        F.avg(F.when(train, u)).alias("_u"),
        *(F.sum(F.when(train, p)).alias(f"_s{k}") for k, p in enumerate(powers)),
        *(F.sum(F.when(train, p * v)).alias(f"_t{k}") for k, p in enumerate(powers[:3])),
    )
    at = centred(F.col("origin"), zero, 1.0)
    solved = solve_normal_equations(fits, [f"_s{k}" for k in range(5)], [f"_t{k}" for k in range(3)], ["_a0", "_a1", "_a2"])
    return solved.select(
        *keys, "origin", "observed", "n_train", "last", "mean",
        F.when(F.col("n_train") >= 2, F.col("mean") + F.col("_slope") * (at - F.col("_u"))).alias("linear"),
        F.when(F.col("n_train") >= 3, horner([F.col("_a0"), F.col("_a1"), F.col("_a2")], at)).alias("poly2"),
    )


def select_models(series: DataFrame, keys: Sequence[str], period: str, y: str, test_years: Sequence[int],
                  target: int, z: float) -> DataFrame:
    """The best candidate per series, and its forecast of ``target`` from the whole series.

    Test years are those of ``test_years`` that the series has, with at least
    one earlier year. A candidate that lacks training years for any of them
    drops out. Series without a test year give no row. The band is the
    forecast -/+ ``z`` times the model's ``rmse`` over the test years.
    """
    if target <= max(test_years):
        raise ValueError(f"target {target} must be after the test years")
    # One distribution by series serves both groupings below.
    forecasts = candidate_forecasts(series.repartition(*keys), keys, period, y, [*test_years, target])
    test = (F.col("origin") != target) & F.col("observed").isNotNull() & (F.col("n_train") > 0)
    errors = []
    for c in CANDIDATES:
        miss = F.col(c) - F.col("observed")
        complete = F.count_if(test & F.col(c).isNull()) == 0
        errors.append(F.when(complete, F.sqrt(F.avg(F.when(test, miss * miss)))).alias(f"_rmse_{c}"))
        errors.append(F.max(F.when(F.col("origin") == target, F.col(c))).alias(f"_at_{c}"))
    tried = forecasts.groupBy(*keys).agg(F.count_if(test).alias("n_tests"), *errors).where(F.col("n_tests") > 0)
    lowest = F.least(*(F.col(f"_rmse_{c}") for c in CANDIDATES))
    best = F.coalesce(*(
        F.when(F.col(f"_rmse_{c}") <= lowest + TIE,
               F.struct(F.lit(c).alias("model"), F.col(f"_rmse_{c}").alias("rmse"), F.col(f"_at_{c}").alias("pred")))
        for c in CANDIDATES))
    chosen = tried.select(*keys, "n_tests", best.alias("_best")).select(*keys, "n_tests", "_best.*")
    return chosen.select(*keys, "model", "n_tests", "rmse", F.lit(target).cast("bigint").alias("year"),
                         F.col("pred").alias("predicted_rate"), (F.col("pred") - z * F.col("rmse")).alias("lower"),
                         (F.col("pred") + z * F.col("rmse")).alias("upper"))
