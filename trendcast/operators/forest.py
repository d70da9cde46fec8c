"""Random-forest trend of a period series, fitted with Spark MLlib.

The forest trains on the period means (one row per period, so its size is
bounded by the length of the history window). Trees cannot extrapolate: every
period after the history gets the prediction of the last training period, so
a flat forecast is the correct output, not a defect.

A seed alone does not make MLlib's bootstrap repeatable, because sampling
follows the input's partitioning and row order. The training rows are
therefore placed in one partition, sorted by period, before fitting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendcast.operators.trends import r_squared


@dataclass(frozen=True)
class ForestSettings:
    """Forest size and training settings."""

    trees: int = 200
    depth: int = 8
    seed: int = 42
    bins: int = 32


def _features(df: DataFrame, period: str) -> DataFrame:
    assembler = VectorAssembler(inputCols=["_x"], outputCol="_features")
    return assembler.transform(df.withColumn("_x", F.col(period).cast("double")))


def fit_forest(series: DataFrame, period: str, y: str,
               settings: ForestSettings = ForestSettings()) -> RandomForestRegressionModel:
    """Fit the forest on a period series; raises ValueError with no rows."""
    train = series.select(period, y).where(F.col(y).isNotNull())
    if train.isEmpty():
        raise ValueError("the forest has no training rows")
    ordered = _features(train.repartition(1).sortWithinPartitions(period), period)
    forest = RandomForestRegressor(
        featuresCol="_features",
        labelCol=y,
        predictionCol="_pred",
        numTrees=settings.trees,
        maxDepth=settings.depth,
        seed=settings.seed,
        maxBins=settings.bins,
        impurity="variance",
        bootstrap=True,
    )
    return forest.fit(ordered)


def forest_scores(model: RandomForestRegressionModel, series: DataFrame, horizon: DataFrame,
                  period: str, y: str, z: float) -> tuple[DataFrame, DataFrame]:
    """In-sample metrics and banded horizon forecasts of a fitted forest.

    Training and horizon rows are scored in one pass; the in-sample error is
    then spread over the horizon rows by a window over this small table, so
    no value travels through the driver.
    """
    both = series.select(
        F.col(period).cast("bigint").alias("year"), F.col(y).alias("_y"), F.lit(True).alias("_train")
    ).unionByName(
        horizon.select(F.col("year").cast("bigint").alias("year"),
                       F.lit(None).cast("double").alias("_y"), F.lit(False).alias("_train"))
    )
    scored = model.transform(_features(both, "year")).drop("_features", "_x")
    every = Window.partitionBy()
    resid = F.col("_y") - F.col("_pred")
    t = F.col("_train")
    n = F.count(F.when(t, F.lit(1))).over(every)
    sse = F.sum(F.when(t, resid * resid)).over(every)
    sst = F.var_pop(F.when(t, F.col("_y"))).over(every) * n
    largest = F.max(F.when(t, F.abs(F.col("_y")))).over(every)
    scored = scored.withColumns({"_n": n, "_sse": sse, "_sst": sst, "_largest": largest})
    scored = scored.withColumns(
        {"_rmse": F.sqrt(F.col("_sse") / F.col("_n")),
         "_r2": r_squared(F.col("_sse"), F.col("_sst"), F.col("_n"), F.col("_largest"))}
    )
    # Every training row carries the same window values; one global
    # aggregate turns them into the single metrics row.
    metrics = scored.where(t).agg(
        F.first("_rmse").alias("rmse"), F.first("_r2").alias("r2")
    ).select(
        F.lit("forest").alias("model"),
        "rmse",
        "r2",
        F.lit(None).cast("double").alias("intercept"),
        F.lit(None).cast("array<double>").alias("coefficients"),
    )
    zc = F.lit(float(z))
    forecast = scored.where(~t).select(
        "year",
        F.col("_pred").alias("pred"),
        (F.col("_pred") - zc * F.col("_rmse")).alias("lower"),
        (F.col("_pred") + zc * F.col("_rmse")).alias("upper"),
    )
    return metrics, forecast
