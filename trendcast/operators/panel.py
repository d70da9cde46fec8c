"""One forecast model for many short series, trained on all places together.

A series is a place's values for one group (topic, sex, age and rate type). Its
value is predicted relative to the group's mean, from what was known before
that year: how the place compares with other places over all groups, how this
series does, and its latest value. Each average is pulled toward the more
general one, so a short series borrows from its place, and a new place from the
group. The weights of these parts, and the yearly change, are learnt from the
training years by a linear regression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendcast.sources.checkpoints import written

FEATURES = ("place_level", "series_level", "latest", "place_doubt", "series_doubt", "_year")
#: Relative values beyond these are clipped: they are typing errors, not rates.
LOWEST, HIGHEST = 0.25, 4.0
#: An average counts this many values of the more general level beside its own.
PULL = 2.0


def _relative(value: Column, level: Column) -> Column:
    """A value relative to its group's mean, 1 where that mean says nothing."""
    return F.when(level > 0, F.greatest(F.least(value / level, F.lit(HIGHEST)), F.lit(LOWEST))).otherwise(1.0)


def panel_features(cells: DataFrame, place: str, group: Sequence[str], year: str, value: str, train: tuple[int, int],
                   target: int) -> DataFrame:
    """Each cell of the training years and the target year, with what earlier years say about it.

    Adds ``baseline`` (mean of the group's training values, NULL if none),
    ``level`` (the same, or the mean of all training values), ``relative`` (NULL in the
    target year, whose values are never used) and ``FEATURES``.
    """
    trains = F.col(year).between(*train)
    cells = cells.where(trains | (F.col(year) == target))
    known = cells.where(trains)
    means = known.groupBy(*group).agg(F.avg(value).alias("baseline"))
    overall = known.agg(F.avg(value)).first()[0]
    if overall is None:
        raise ValueError(f"no values in the training years {train[0]}-{train[1]}")
    rows = cells.join(means, list(group), "left").withColumn("level", F.coalesce("baseline", F.lit(overall)))
    rows = written(rows.withColumn("relative", F.when(trains, _relative(F.col(value), F.col("level")))))
    # A place may have very many values: its years are summed up first.
    by_year = rows.groupBy(place, year).agg(F.sum("relative").alias("_sum"), F.count("relative").alias("_n"))
    before = Window.partitionBy(place).orderBy(year).rangeBetween(Window.unboundedPreceding, -1)
    places = by_year.select(place, year, F.coalesce(F.sum("_sum").over(before), F.lit(0.0)).alias("_place_sum"),
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_place_n"))
    earlier = Window.partitionBy(place, *group).orderBy(year).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({
        "_series_sum": F.coalesce(F.sum("relative").over(earlier), F.lit(0.0)),
        "_series_n": F.count("relative").over(earlier),
        "_last": F.last("relative", ignorenulls=True).over(earlier),
    }).join(places, [place, year])
    return rows.withColumn("place_level", (F.col("_place_sum") + PULL) / (F.col("_place_n") + PULL)).withColumn(
        "series_level", (F.col("_series_sum") + PULL * F.col("place_level")) / (F.col("_series_n") + PULL)).withColumns({
            "latest": F.coalesce("_last", "series_level"),
            # Levels that rest on few values deserve less weight.
            "place_doubt": (F.col("place_level") - 1) / (F.col("_place_n") + 1),
            "series_doubt": (F.col("series_level") - F.col("place_level")) / (F.col("_series_n") + 1),
            "_year": (F.col(year) - F.lit(train[1])).cast("double"),
        }).drop("_place_sum", "_place_n", "_series_sum", "_series_n", "_last")


def train_panel(features: DataFrame) -> PipelineModel:
    """Fit the regression to the rows that have a relative value."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    regression = LinearRegression(featuresCol="_features", labelCol="relative", predictionCol="_relative",
                                  solver="normal", regParam=1e-6)
    ready = assembler.transform(features.where(F.col("relative").isNotNull()))
    return PipelineModel([assembler, regression.fit(ready)])


def predict_panel(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``pred``: the predicted relative value times the group's level."""
    return model.transform(features).withColumn("pred", F.col("_relative") * F.col("level")).drop("_features", "_relative")
