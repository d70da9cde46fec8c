"""Means in which every place counts by its number of people, and forecasts of yearly deaths built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendcast.sources.checkpoints import written

#: What a population estimate is for.
ESTIMATE = ("location_id", "year", "stratification1", "stratification2")


def latest_populations(populations: DataFrame) -> DataFrame:
    """The latest estimate per place, year, sex group and age group, where it is above 0.

    The estimate with the highest ``population_id`` counts, even if it is
    NULL: a withdrawn figure does not bring its predecessor back.
    """
    latest = populations.groupBy(*ESTIMATE).agg(F.max_by("population", "population_id").alias("population"))
    return latest.where(F.col("population") > 0)


def weighted_rates(values: DataFrame, places: DataFrame, populations: DataFrame, region: str,
                   by: Sequence[str]) -> DataFrame:
    """Population-weighted mean ``value`` per region and ``by`` columns, and the same over all regions.

    ``values`` holds one row per place and ``by`` columns, among them those of
    an estimate. Only values of ``places`` (``location_id`` and ``region``)
    count, so regional totals among the values are not counted again. Rows
    with a NULL region cover all places. Values without a usable population
    are only counted, in ``n_unweighted``.

    Rows for all regions come from the regional sums, not from a second pass
    over the values.
    """
    located = values.join(places.select("location_id", region), "location_id")
    rows = located.join(latest_populations(populations), list(ESTIMATE), "left")
    weighted = F.col("population").isNotNull()
    sums = rows.groupBy(region, *by).agg(
        F.sum(F.when(weighted, F.col("value") * F.col("population"))).alias("_total"),
        F.sum("population").alias("_people"),
        F.count("population").alias("_cells"),
        F.count_if(~weighted).alias("_others"),
    )
    both = sums.groupingSets([[region, *by], [*by]], region, *by).agg(
        F.sum("_total").alias("_total"),
        F.coalesce(F.sum("_people"), F.lit(0)).cast("bigint").alias("population"),
        F.sum("_cells").cast("bigint").alias("n_cells"),
        F.sum("_others").cast("bigint").alias("n_unweighted"),
        F.grouping(region).alias("_all"),
    )
    # Places without a region count for the whole only.
    return both.where((F.col("_all") == 1) | F.col(region).isNotNull()).select(
        region, *by, F.try_divide("_total", "population").alias("rate"), "population", "n_cells", "n_unweighted")


def population_trends(populations: DataFrame, places: DataFrame, region: str, start: int, end: int,
                      origin: int) -> DataFrame:
    """Per region, the sum of the least-squares lines through its places' populations.

    ``populations`` holds at most one row per place and year. Places with
    fewer than two years from ``start`` to ``end`` are left out. A sum of
    lines is a line: it is returned as its value at ``origin`` (``people``)
    and its change per year (``growth``).
    """
    x, y = F.col("year").cast("double"), F.col("population").cast("double")
    lines = populations.where(F.col("year").between(start, end)).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("_years"), F.regr_slope(y, x).alias("_slope"),
        F.avg(x).alias("_x"), F.avg(y).alias("_y")).where(F.col("_years") >= 2)
    return lines.join(places.select("location_id", region), "location_id").groupBy(region).agg(
        F.sum(F.col("_y") + F.col("_slope") * (origin - F.col("_x"))).alias("people"), F.sum("_slope").alias("growth"))


def forecast_deaths(rates: DataFrame, people: DataFrame, region: str, group: str, horizon: tuple[int, int],
                    origin: int, per: float = 100_000.0) -> DataFrame:
    """Deaths per region, ``group`` and future year: the trend of the rate times that of the population.

    ``rates`` holds one yearly ``rate`` per region and group; series with
    fewer than two years are left out, as are regions without ``people`` (see
    :func:`population_trends`). Rows with a NULL region are the totals, their
    rate being deaths over population.
    """
    x, y = F.col("year").cast("double"), F.col("rate")
    fits = rates.groupBy(region, group).agg(
        F.count(F.lit(1)).alias("_years"), F.regr_slope(y, x).alias("_slope"),
        F.avg(x).alias("_x"), F.avg(y).alias("_y")).where(F.col("_years") >= 2)
    years = F.explode(F.sequence(F.lit(horizon[0]).cast("bigint"), F.lit(horizon[1]).cast("bigint")))
    rows = fits.join(people, region).withColumn("year", years).select(
        region, group, "year",
        (F.col("_y") + F.col("_slope") * (F.col("year") - F.col("_x"))).alias("rate"),
        (F.col("people") + F.col("growth") * (F.col("year") - origin)).alias("population"))
    rows = rows.withColumn("deaths", F.col("rate") * F.col("population") / per)
    # Regions have one row each per group and year, so their sums are themselves.
    sums = rows.groupingSets([[region, group, "year"], [group, "year"]], region, group, "year").agg(
        F.first("rate").alias("_rate"), F.sum("population").alias("population"), F.sum("deaths").alias("deaths"))
    rate = F.when(F.col(region).isNotNull(), F.col("_rate")).otherwise(F.try_divide("deaths", "population") * per)
    return sums.select(region, group, "year", rate.alias("rate"), "population", "deaths")


def stable_rates(values: DataFrame, places: DataFrame, populations: DataFrame, region: str, by: Sequence[str],
                 per: float = 100_000.0) -> DataFrame:
    """Rates of places, drawn toward their region's the more, the fewer people are behind them.

    ``values`` holds one ``value`` per place, year and sex and age group. Years
    are pooled by population. How far places truly differ (``spread``) is what
    their rates vary beyond the chance that comes with few people, and
    ``own_share`` is the part of a place's distance that it explains.
    """
    rows = values.join(latest_populations(populations), list(ESTIMATE)).join(places.select("location_id", region), "location_id")
    place = written(rows.groupBy("location_id", *by, region).agg(
        F.sum("population").alias("people"), (F.sum(F.col("value") * F.col("population")) / F.sum("population")).alias("rate")))
    # One row per region from here on, joined back to its places.
    means = place.groupBy(region, *by).agg((F.sum(F.col("rate") * F.col("people")) / F.sum("people")).alias("state_rate"))
    known = place.join(means, [region, *by])
    off = F.col("rate") - F.col("state_rate")
    chance = per * F.col("state_rate") * F.count(F.lit(1)) / F.sum("people")
    spread = known.groupBy(region, *by, "state_rate").agg(
        F.greatest(F.sum(F.col("people") * off * off) / F.sum("people") - chance, F.lit(0.0)).alias("_spread"))
    share = F.when(F.col("state_rate") > 0, F.col("_spread") / (F.col("_spread") + per * F.col("state_rate") / F.col("people")))
    return place.join(spread, [region, *by]).withColumn("own_share", share).select(
        "location_id", *by, region, "people", "rate", "state_rate", "own_share",
        (F.col("state_rate") + F.col("own_share") * off).alias("stable_rate"))


def explain_change(rates: DataFrame, people: DataFrame, region: str, group: str, parts: Sequence[str],
                   per: float = 100_000.0) -> DataFrame:
    """The change in deaths per region and ``group``, split into the effects of size, age and rates.

    ``people`` has per region the columns ``{part}_0`` and ``{part}_1``: people of
    each age group at the start and the end. ``rates`` has the same columns per
    region and group; rows that lack one are left out. A factor's effect is the
    change when it alone switches to its end values, averaged over the orders in
    which all three can switch. Rows with a NULL region are the sums.
    """
    rated = rates.dropna(subset=[f"{p}_{t}" for p in parts for t in (0, 1)]).join(
        people.select(region, *(F.col(f"{p}_{t}").alias(f"_{p}_{t}") for p in parts for t in (0, 1))), region)
    total = [sum((F.col(f"_{p}_{t}") for p in parts), F.lit(0.0)) for t in (0, 1)]

    def deaths(size: int, age: int, rate: int) -> Column:
        mean = sum((F.col(f"_{p}_{age}") / total[age] * F.col(f"{p}_{rate}") for p in parts), F.lit(0.0))
        return total[size] * mean / per

    def effect(factor: int) -> Column:
        change = F.lit(0.0)
        for a, b, weight in ((0, 0, 2), (0, 1, 1), (1, 0, 1), (1, 1, 2)):
            before, after = [a, b], [a, b]
            before.insert(factor, 0)
            after.insert(factor, 1)
            change = change + weight * (deaths(*after) - deaths(*before)) / 6
        return change

    found = rated.select(region, group, deaths(0, 0, 0).alias("deaths_start"), deaths(1, 1, 1).alias("deaths_end"),
                         effect(0).alias("size_effect"), effect(1).alias("age_effect"), effect(2).alias("rate_effect"))
    return found.groupingSets([[region, group], [group]], region, group).agg(
        *(F.sum(c).alias(c) for c in found.columns[2:]))
