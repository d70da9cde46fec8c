"""Rates and deaths of states and the country, with every county counted by its population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.operators.revisions import current_values
from trendcast.operators.weighting import (
    explain_change,
    forecast_deaths,
    latest_populations,
    population_trends,
    stable_rates,
    weighted_rates,
)
from trendcast.plans.common import HISTORY, HORIZON, observations
from trendcast.plans.releases import CURRENT_CTE
from trendcast.sources.observations import read_table
from trendcast.sources.sinks import write_tables

GROUPS = ("year", "topic_id", "stratification1", "stratification2", "data_value_type")
#: Rates that count each death once: everyone's, not adjusted for age.
ALL_DEATHS = {"stratification1": "Overall", "stratification2": "Overall", "data_value_type": "Crude, 3-year average rate"}
#: Rates fit for comparing places of different age structure.
ADJUSTED = {"stratification1": "Overall", "stratification2": "Overall", "data_value_type": "Age-adjusted, 3-year average rate"}
AGES = {"younger": "Ages 35-64", "older": "Ages 65+"}


def _weighted(spark: SparkSession, data_dir: str, lines: DataFrame) -> DataFrame:
    values = current_values(lines).where(F.col("year").between(*HISTORY) & F.col("value").isNotNull())
    return weighted_rates(values.select("location_id", *GROUPS, "value"), read_table(spark, data_dir, "locations"),
                          read_table(spark, data_dir, "populations"), "state_id", GROUPS)


def population_weighted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean current rate per state and for the country (NULL state), counties weighted by population."""
    return _weighted(spark, data_dir, observations(spark, data_dir))


def _only(df: DataFrame, wanted: dict[str, str]) -> DataFrame:
    for name, text in wanted.items():
        if name in df.columns:
            df = df.where(F.col(name) == text)
    return df


def deaths_forecast_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Yearly deaths per state and topic for 2021-2030, and for the country (NULL state) as their sum.

    With ``out_dir`` the table is also written there as ``deaths_forecast``
    (header CSV).
    """
    rates = _weighted(spark, data_dir, _only(observations(spark, data_dir), ALL_DEATHS)).where(
        F.col("state_id").isNotNull() & F.col("rate").isNotNull())
    people = latest_populations(_only(read_table(spark, data_dir, "populations"), ALL_DEATHS))
    trends = population_trends(people, read_table(spark, data_dir, "locations"), "state_id", *HISTORY, origin=HISTORY[1])
    out = forecast_deaths(rates, trends, "state_id", "topic_id", HORIZON, origin=HISTORY[1])
    if out_dir is not None:
        write_tables({"deaths_forecast": out}, out_dir)
    return out


def stable_place_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates of counties for maps and rankings, in which few people make no extremes."""
    lines = _only(observations(spark, data_dir), ADJUSTED)
    values = current_values(lines).where(F.col("year").between(*HISTORY) & F.col("value").isNotNull())
    return stable_rates(values, read_table(spark, data_dir, "locations"), read_table(spark, data_dir, "populations"),
                        "state_id", ["topic_id"])


def deaths_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's change in yearly deaths from 2010 to 2020 by cause: more people, older people, other rates."""
    cells = {f"{name}_{t}": (F.col("year") == year) & (F.col("stratification2") == group)
             for name, group in AGES.items() for t, year in enumerate(HISTORY)}
    lines = observations(spark, data_dir).where(F.col("stratification2").isin(*AGES.values()))
    rates = _weighted(spark, data_dir, _only(lines, {k: v for k, v in ALL_DEATHS.items() if k != "stratification2"}))
    rates = rates.where(F.col("state_id").isNotNull()).groupBy("state_id", "topic_id").agg(
        *(F.max(F.when(of, F.col("rate"))).alias(name) for name, of in cells.items()))
    usable = latest_populations(read_table(spark, data_dir, "populations").where(
        (F.col("stratification1") == "Overall") & F.col("year").isin(*HISTORY)))
    places = usable.groupBy("location_id").agg(
        *(F.max(F.when(of, F.col("population"))).alias(name) for name, of in cells.items())).dropna()
    people = places.join(read_table(spark, data_dir, "locations").select("location_id", "state_id"), "location_id").groupBy(
        "state_id").agg(*(F.sum(name).alias(name) for name in cells))
    return explain_change(rates, people, "state_id", "topic_id", list(AGES))


_WEIGHTED_CTE = f"""{CURRENT_CTE},
latest AS (
  SELECT * FROM populations
  QUALIFY row_number() OVER (PARTITION BY location_id, year, stratification1, stratification2 ORDER BY population_id DESC) = 1
),
usable AS (SELECT * FROM latest WHERE population > 0),
located AS (
  SELECT l.state_id, c.*, u.population FROM current c JOIN locations l ON c.location_id = l.location_id
  LEFT JOIN usable u ON c.location_id = u.location_id AND c.year = u.year
    AND c.stratification1 = u.stratification1 AND c.stratification2 = u.stratification2
  WHERE c.year BETWEEN 2010 AND 2020 AND c.value IS NOT NULL
),
weighted AS (
  SELECT g.state_id, year, topic_id, stratification1, stratification2, data_value_type,
         sum(value * population) / sum(population) AS rate, CAST(coalesce(sum(population), 0) AS BIGINT) AS population,
         count(population) AS n_cells, count(*) - count(population) AS n_unweighted
  FROM (SELECT * FROM located UNION ALL SELECT * REPLACE (NULL AS state_id) FROM located) g GROUP BY ALL
)"""

POPULATION_WEIGHTED_RATES_SQL = f"WITH {_WEIGHTED_CTE} SELECT * FROM weighted"

DEATHS_FORECAST_SQL = f"""WITH {_WEIGHTED_CTE},
rate_lines AS (
  SELECT state_id, topic_id, regr_slope(rate, year) AS b, avg(rate) - regr_slope(rate, year) * (avg(year) - 2020) AS a
  FROM weighted
  WHERE state_id IS NOT NULL AND rate IS NOT NULL AND stratification1 = 'Overall' AND stratification2 = 'Overall'
    AND data_value_type = 'Crude, 3-year average rate'
  GROUP BY ALL HAVING count(*) >= 2
),
people_lines AS (
  SELECT location_id, regr_slope(population, year) AS b,
         avg(population) - regr_slope(population, year) * (avg(year) - 2020) AS a
  FROM usable WHERE stratification1 = 'Overall' AND stratification2 = 'Overall' AND year BETWEEN 2010 AND 2020
  GROUP BY ALL HAVING count(*) >= 2
),
forecasts AS (
  SELECT r.state_id, topic_id, range AS year, any_value(r.a + r.b * (range - 2020)) AS rate,
         sum(p.a + p.b * (range - 2020)) AS population
  FROM rate_lines r JOIN locations l ON r.state_id = l.state_id JOIN people_lines p ON p.location_id = l.location_id
  CROSS JOIN range(2021, 2031) GROUP BY ALL
),
deaths AS (SELECT *, rate * population / 100000 AS deaths FROM forecasts)
SELECT * FROM deaths
UNION ALL
SELECT NULL, topic_id, year, CASE WHEN sum(population) <> 0 THEN sum(deaths) / sum(population) * 100000 END,
       sum(population), sum(deaths)
FROM deaths GROUP BY topic_id, year"""


STABLE_RATES_SQL = f"""WITH {_WEIGHTED_CTE},
place AS (
  SELECT location_id, topic_id, state_id, CAST(sum(population) AS BIGINT) AS people, sum(value * population) / sum(population) AS rate
  FROM located WHERE population IS NOT NULL AND stratification1 = 'Overall' AND stratification2 = 'Overall'
    AND data_value_type = 'Age-adjusted, 3-year average rate'
  GROUP BY ALL
),
means AS (SELECT state_id, topic_id, sum(rate * people) / sum(people) AS m FROM place GROUP BY ALL),
spreads AS (
  SELECT state_id, topic_id, m, greatest(sum(people * (rate - m) ** 2) / sum(people) - 100000 * m * count(*) / sum(people), 0) AS spread
  FROM place JOIN means USING (state_id, topic_id) GROUP BY state_id, topic_id, m
)
SELECT location_id, topic_id, state_id, people, rate, m AS state_rate,
       CASE WHEN m > 0 THEN spread / (spread + 100000 * m / people) END AS own_share,
       CASE WHEN m > 0 THEN m + spread / (spread + 100000 * m / people) * (rate - m) END AS stable_rate
FROM place JOIN spreads USING (state_id, topic_id)"""

DEATHS_CHANGE_SQL = f"""WITH {_WEIGHTED_CTE},
r AS (
  SELECT state_id, topic_id, max(rate) FILTER (year = 2010 AND stratification2 = 'Ages 35-64') AS a0,
         max(rate) FILTER (year = 2020 AND stratification2 = 'Ages 35-64') AS a1,
         max(rate) FILTER (year = 2010 AND stratification2 = 'Ages 65+') AS b0,
         max(rate) FILTER (year = 2020 AND stratification2 = 'Ages 65+') AS b1
  FROM weighted WHERE state_id IS NOT NULL AND stratification1 = 'Overall' AND data_value_type = 'Crude, 3-year average rate'
  GROUP BY ALL
),
places AS (
  SELECT location_id, max(population) FILTER (year = 2010 AND stratification2 = 'Ages 35-64') AS p0,
         max(population) FILTER (year = 2020 AND stratification2 = 'Ages 35-64') AS p1,
         max(population) FILTER (year = 2010 AND stratification2 = 'Ages 65+') AS q0,
         max(population) FILTER (year = 2020 AND stratification2 = 'Ages 65+') AS q1
  FROM usable WHERE stratification1 = 'Overall' GROUP BY location_id
),
people AS (
  SELECT state_id, sum(p0) AS p0, sum(p1) AS p1, sum(q0) AS q0, sum(q1) AS q1
  FROM places JOIN locations USING (location_id) WHERE p0 + p1 + q0 + q1 IS NOT NULL GROUP BY state_id
),
d AS (
  SELECT state_id, topic_id,
         (p0 + q0) * (p0 * a0 + q0 * b0) / (p0 + q0) / 1e5 AS d000, (p1 + q1) * (p0 * a0 + q0 * b0) / (p0 + q0) / 1e5 AS d100,
         (p0 + q0) * (p1 * a0 + q1 * b0) / (p1 + q1) / 1e5 AS d010, (p0 + q0) * (p0 * a1 + q0 * b1) / (p0 + q0) / 1e5 AS d001,
         (p1 + q1) * (p1 * a0 + q1 * b0) / (p1 + q1) / 1e5 AS d110, (p1 + q1) * (p0 * a1 + q0 * b1) / (p0 + q0) / 1e5 AS d101,
         (p0 + q0) * (p1 * a1 + q1 * b1) / (p1 + q1) / 1e5 AS d011, (p1 + q1) * (p1 * a1 + q1 * b1) / (p1 + q1) / 1e5 AS d111
  FROM r JOIN people USING (state_id) WHERE a0 + a1 + b0 + b1 IS NOT NULL
),
e AS (
  SELECT state_id, topic_id, d000 AS deaths_start, d111 AS deaths_end,
         (2 * (d100 - d000) + d110 - d010 + d101 - d001 + 2 * (d111 - d011)) / 6 AS size_effect,
         (2 * (d010 - d000) + d110 - d100 + d011 - d001 + 2 * (d111 - d101)) / 6 AS age_effect,
         (2 * (d001 - d000) + d101 - d100 + d011 - d010 + 2 * (d111 - d110)) / 6 AS rate_effect
  FROM d
)
SELECT * FROM e
UNION ALL
SELECT NULL, topic_id, sum(deaths_start), sum(deaths_end), sum(size_effect), sum(age_effect), sum(rate_effect) FROM e GROUP BY topic_id"""
