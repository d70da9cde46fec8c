"""Past states of the data: every version of a value, and forecasts replayed from what was known then."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendcast.operators.history import replay_forecasts, value_versions
from trendcast.plans.common import observations, scratch_dir
from trendcast.plans.releases import CURRENT_CTE
from trendcast.sources.history_table import read_history, write_history

CUTOFF_YEARS = tuple(range(2014, 2022))
REPLAYED_YEARS = (2010, 2022)


def observation_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Every version of each reported value with the span in which it was current.

    The versions are written as a table (a fresh folder under the session's
    checkpoint folder unless ``table_dir`` names one), which
    ``history_table.read_as_of`` reads as of any date; the table is returned.
    """
    table = table_dir or scratch_dir(spark, "history")
    write_history(value_versions(observations(spark, data_dir)), table)
    return read_history(spark, table)


def vintage_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, trend lines drawn at the start of 2014 to 2021 from the lines published by then.

    Scored against today's yearly means. Lines published at or after a cutoff
    have no influence on that cutoff's predictions.
    """
    versions = value_versions(observations(spark, data_dir))
    return replay_forecasts(versions, ["topic_id"], CUTOFF_YEARS, *REPLAYED_YEARS)


_CELL = "location_id, year, topic_id, stratification1, stratification2, data_value_type"

OBSERVATION_HISTORY_SQL = f"""WITH {CURRENT_CTE},
texts AS (
  SELECT location_id, _year AS year, topic_id, stratification1, stratification2, data_value_type, published_at,
         max(data_value) AS data_value
  FROM cells GROUP BY ALL
),
steps AS (
  SELECT *, row_number() OVER w AS _n, lag(data_value) OVER w AS _before
  FROM texts WINDOW w AS (PARTITION BY {_CELL} ORDER BY published_at)
)
SELECT {_CELL}, row_number() OVER w AS version, data_value, published_at AS valid_from,
       lead(published_at) OVER w AS valid_to
FROM steps WHERE _n = 1 OR data_value IS DISTINCT FROM _before
WINDOW w AS (PARTITION BY {_CELL} ORDER BY published_at)"""

VINTAGE_BACKTEST_SQL = f"""WITH {CURRENT_CTE},
cutoffs AS (SELECT CAST(range AS INTEGER) AS cutoff_year FROM range(2014, 2022)),
known_lines AS (
  SELECT cutoff_year, cells.*, row_number() OVER (
    PARTITION BY cutoff_year, location_id, _year, topic_id, stratification1, stratification2, data_value_type
    ORDER BY published_at DESC, data_value DESC NULLS LAST) AS _newest
  FROM cells JOIN cutoffs ON published_at < make_timestamptz(cutoff_year, 1, 1, 0, 0, 0, 'UTC')
),
known AS (
  SELECT cutoff_year, topic_id, _year AS year, avg(_value) AS rate
  FROM known_lines WHERE _newest = 1 AND isfinite(_value) AND _year BETWEEN 2010 AND cutoff_year - 1 GROUP BY ALL
),
fits AS (
  SELECT cutoff_year, topic_id, count(*) AS n_known, regr_slope(rate, year) AS slope, avg(rate) AS mean_rate, avg(year) AS mean_year
  FROM known GROUP BY ALL
),
final AS (
  SELECT topic_id, year, avg(value) AS observed FROM current
  WHERE value IS NOT NULL AND year BETWEEN 2010 AND 2022 GROUP BY ALL
)
SELECT c.cutoff_year, f.topic_id, f.year, coalesce(n_known, 0) AS n_known,
       CASE WHEN n_known >= 2 THEN mean_rate + slope * (f.year - mean_year) END AS pred, observed,
       CASE WHEN n_known >= 2 THEN mean_rate + slope * (f.year - mean_year) END - observed AS error
FROM final f JOIN cutoffs c ON f.year >= c.cutoff_year
LEFT JOIN fits ON fits.cutoff_year = c.cutoff_year AND fits.topic_id = f.topic_id"""
