"""Period series, rankings, grid cells and approximate statistics of clean rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.operators import aggregates as agg
from trendcast.plans.common import (
    CLEAN_ROWS_CTE,
    MIN_PERIODS,
    MIN_ROWS,
    TOP_K,
    YEARLY_CTE,
    clean_rows,
    national_series,
)


def yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rate per data year over all clean rows, by year."""
    return agg.sort_bounded(national_series(clean_rows(spark, data_dir)).select("year", "death_rate"), "year")


def _keyed_yearly(spark: SparkSession, data_dir: str, key: str, drop_null: bool) -> DataFrame:
    series = agg.period_means(clean_rows(spark, data_dir), "year", "data_value", [key],
                              drop_null_keys=drop_null)
    return series.select(key, "year", "rate", "n_rows")


def group_yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rate and row count per state code and year; NULL codes dropped."""
    return _keyed_yearly(spark, data_dir, "location_abbr", True)


def stratum_yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rate and row count per sex group and year; NULL is a group."""
    return _keyed_yearly(spark, data_dir, "stratification1", False)


def topic_yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rate and row count per topic and year."""
    return _keyed_yearly(spark, data_dir, "topic_id", False)


def place_yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rate and row count per place id and year; NULL is a group."""
    return _keyed_yearly(spark, data_dir, "location_id", False)


def level_yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rate and row count per geographic level and year."""
    return _keyed_yearly(spark, data_dir, "geographic_level", False)


def location_series(spark: SparkSession, data_dir: str, location_abbr: str | None = "XM") -> DataFrame:
    """Yearly mean rate of one state code, matched exactly; NULL matches nothing."""
    rows = clean_rows(spark, data_dir)
    if location_abbr is None:
        rows = rows.where(F.lit(False))
    else:
        rows = rows.where(F.col("location_abbr") == F.lit(location_abbr))
    return agg.sort_bounded(agg.period_means(rows, "year", "data_value").select("year", "rate"), "year")


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct state codes among clean rows, exact text; NULL is one value."""
    return clean_rows(spark, data_dir).select("location_abbr").distinct()


def group_support(spark: SparkSession, data_dir: str, min_rows: int = MIN_ROWS,
                  min_periods: int = MIN_PERIODS) -> DataFrame:
    """Per state code: clean rows, distinct years, and whether it may be forecast.

    Rows are first reduced to one per (code, year), so the distinct-year count
    is a plain count of a small table.
    """
    series = agg.period_means(clean_rows(spark, data_dir), "year", "data_value", ["location_abbr"])
    out = series.groupBy("location_abbr").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_periods")
    )
    return out.withColumn(
        "qualifies", (F.col("n_rows") >= min_rows) & (F.col("n_periods") >= min_periods)
    )


def location_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """State codes ranked by mean rate, highest first; ties by code, NULL first."""
    means = agg.group_means(clean_rows(spark, data_dir), ["location_abbr"], "data_value")
    return agg.rank_rows(means, "avg_rate", ["location_abbr"]).select("location_abbr", "avg_rate", "rank")


def top_locations(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k state codes with the highest mean rate."""
    means = agg.group_means(clean_rows(spark, data_dir), ["location_abbr"], "data_value")
    return agg.top_k(means, "avg_rate", ["location_abbr"], k).select("location_abbr", "avg_rate", "rank")


def stratum_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex groups ranked by mean rate, highest first; ties by value, NULL first."""
    means = agg.group_means(clean_rows(spark, data_dir), ["stratification1"], "data_value")
    return agg.rank_rows(means, "avg_rate", ["stratification1"]).select("stratification1", "avg_rate", "rank")


def location_stratum_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each state code, sex groups ranked by mean rate."""
    means = agg.group_means(clean_rows(spark, data_dir), ["location_abbr", "stratification1"], "data_value")
    ranked = agg.rank_rows(means, "avg_rate", ["stratification1"], partition=["location_abbr"])
    return ranked.select("location_abbr", "stratification1", "avg_rate", "rank")


def top_places(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k place ids with the highest mean rate (distributed top-k)."""
    means = agg.group_means(clean_rows(spark, data_dir), ["location_id"], "data_value")
    return agg.top_k(means, "avg_rate", ["location_id"], k).select("location_id", "avg_rate", "n_rows", "rank")


def place_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place id ranked by mean rate, highest first; ties by id, NULL first.

    Place ids grow with the data, so the ranking is numbered in parallel
    ranges rather than in one window.
    """
    means = agg.group_means(clean_rows(spark, data_dir), ["location_id"], "data_value")
    ranked = agg.rank_rows_distributed(means, "avg_rate", ["location_id"])
    return ranked.select("location_id", "avg_rate", "n_rows", "rank")


def grid_means(spark: SparkSession, data_dir: str, cell: float = 1.0) -> DataFrame:
    """Row count and mean rate per grid cell of ``cell`` degrees."""
    return agg.grid_means(clean_rows(spark, data_dir), "x_lon", "y_lat", "data_value", cell)


def level_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state code and year: the state-level mean beside the mean of county rows.

    County, state and nation rows are mixed in one table with nothing marking
    the overlap; this puts a state's own figure next to its counties' in one
    aggregation, with no join.
    """
    rows = clean_rows(spark, data_dir).where(F.col("location_abbr").isNotNull())
    level = F.col("geographic_level")
    v = F.col("data_value")
    return rows.groupBy("location_abbr", "year").agg(
        F.avg(F.when(level == "State", v)).alias("state_rate"),
        F.avg(F.when(level == "County", v)).alias("county_rate"),
        F.count_if(level == "State").alias("n_state"),
        F.count_if(level == "County").alias("n_county"),
    )


def approx_yearly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the rate per year, with exact row counts."""
    return agg.approx_quantiles(clean_rows(spark, data_dir), ["year"], "data_value",
                                [0.25, 0.5, 0.75], ["p25", "p50", "p75"])


def approx_location_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median rate per state code, with exact row counts."""
    return agg.approx_quantiles(clean_rows(spark, data_dir), ["location_abbr"], "data_value",
                                [0.5], ["median"])


def approx_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reporting places per state code, with exact row counts."""
    return agg.approx_distinct(clean_rows(spark, data_dir), ["location_abbr"], "location_id", "n_places")


# Reference SQL (DuckDB) for the queries above.
YEARLY_MEAN_SQL = f"WITH {YEARLY_CTE} SELECT year, death_rate FROM yearly ORDER BY year"


def _keyed_yearly_sql(key: str, drop_null: bool) -> str:
    where = f"WHERE {key} IS NOT NULL" if drop_null else ""
    return (f"WITH {CLEAN_ROWS_CTE} SELECT {key}, year, avg(data_value) AS rate, count(*) AS n_rows "
            f"FROM clean {where} GROUP BY {key}, year")


GROUP_YEARLY_MEAN_SQL = _keyed_yearly_sql("location_abbr", True)
STRATUM_YEARLY_MEAN_SQL = _keyed_yearly_sql("stratification1", False)
TOPIC_YEARLY_MEAN_SQL = _keyed_yearly_sql("topic_id", False)
PLACE_YEARLY_MEAN_SQL = _keyed_yearly_sql("location_id", False)
LEVEL_YEARLY_MEAN_SQL = _keyed_yearly_sql("geographic_level", False)

LOCATION_SERIES_SQL = (f"WITH {CLEAN_ROWS_CTE} SELECT year, avg(data_value) AS rate FROM clean "
                       "WHERE location_abbr = 'XM' GROUP BY year ORDER BY year")

DISTINCT_LOCATIONS_SQL = f"WITH {CLEAN_ROWS_CTE} SELECT DISTINCT location_abbr FROM clean"

GROUP_SUPPORT_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT location_abbr, count(*) AS n_rows, count(DISTINCT year) AS n_periods,
       count(*) >= 3 AND count(DISTINCT year) >= 2 AS qualifies
FROM clean WHERE location_abbr IS NOT NULL GROUP BY location_abbr"""


def _ranking_sql(key: str, limit: int | None = None, extra: str = "") -> str:
    cut = f"WHERE rank <= {limit}" if limit is not None else ""
    return f"""WITH {CLEAN_ROWS_CTE},
means AS (SELECT {key}, avg(data_value) AS avg_rate, count(*) AS n_rows FROM clean GROUP BY {key}),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY avg_rate DESC, {key} ASC NULLS FIRST) AS INTEGER) AS rank
           FROM means)
SELECT {key}, avg_rate{extra}, rank FROM ranked {cut}"""


LOCATION_RANKING_SQL = _ranking_sql("location_abbr")
TOP_LOCATIONS_SQL = _ranking_sql("location_abbr", TOP_K)
STRATUM_RANKING_SQL = _ranking_sql("stratification1")
TOP_PLACES_SQL = _ranking_sql("location_id", TOP_K, extra=", n_rows")
PLACE_RANKING_SQL = _ranking_sql("location_id", extra=", n_rows")

LOCATION_STRATUM_RANKING_SQL = f"""WITH {CLEAN_ROWS_CTE},
means AS (SELECT location_abbr, stratification1, avg(data_value) AS avg_rate
          FROM clean GROUP BY location_abbr, stratification1)
SELECT location_abbr, stratification1, avg_rate,
       CAST(row_number() OVER (PARTITION BY location_abbr
                               ORDER BY avg_rate DESC, stratification1 ASC NULLS FIRST) AS INTEGER) AS rank
FROM means"""

LEVEL_OVERLAP_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT location_abbr, year, avg(CASE WHEN geographic_level = 'State' THEN data_value END) AS state_rate,
       avg(CASE WHEN geographic_level = 'County' THEN data_value END) AS county_rate,
       CAST(count_if(geographic_level = 'State') AS BIGINT) AS n_state,
       CAST(count_if(geographic_level = 'County') AS BIGINT) AS n_county
FROM clean WHERE location_abbr IS NOT NULL GROUP BY location_abbr, year"""

GRID_MEANS_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT CAST(floor(x_lon / 1.0) AS BIGINT) AS cell_lon, CAST(floor(y_lat / 1.0) AS BIGINT) AS cell_lat,
       count(*) AS n_rows, avg(data_value) AS avg_rate
FROM clean
WHERE x_lon IS NOT NULL AND y_lat IS NOT NULL AND NOT isnan(x_lon) AND NOT isnan(y_lat)
GROUP BY 1, 2"""
