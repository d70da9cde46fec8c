"""Current values compared with those of other places, groups and years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.operators import breaks, comparisons
from trendcast.operators.aggregates import period_means
from trendcast.operators.conforming import conform
from trendcast.operators.revisions import CELL, current_values
from trendcast.plans.common import CLEAN_ROWS_CTE, HISTORY, clean_rows, observations
from trendcast.plans.releases import CURRENT_CTE
from trendcast.sources.observations import read_table

OUTLIER_SCORE = 3.5
WHOLE = "Overall"
CONFORMED = ("release_id", "location_id", "year", "topic_id", "stratification1", "stratification2", "data_value_type",
             "data_value", "place_match", "state_code", "region", "place_name", "y_lat", "x_lon")


def _values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current values inside the history window."""
    return current_values(observations(spark, data_dir)).where(
        F.col("year").between(*HISTORY) & F.col("value").isNotNull())


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current values far outside those of other places for the same year and groups."""
    peers = [c for c in CELL if c != "location_id"]
    found = comparisons.outliers(_values(spark, data_dir), peers, "value", OUTLIER_SCORE)
    return found.select(*CELL, "published_at", "value", "median", "mad", "score", "n_peers")


def stratum_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex and age groups compared with the whole population over the same places, per topic and year."""
    return comparisons.ratios_to_whole(_values(spark, data_dir), CELL, "value", ["stratification1", "stratification2"],
                                       WHOLE, ["topic_id", "data_value_type", "year"])


def rate_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions of the map where high or low rates cluster, per topic, in cells of one degree."""
    return comparisons.map_clusters(clean_rows(spark, data_dir), "topic_id", "x_lon", "y_lat", "data_value")


def trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and state code, the year in which the trend turned."""
    keys = ["topic_id", "location_abbr"]
    return breaks.trend_breaks(period_means(clean_rows(spark, data_dir), "year", "data_value", keys), keys, "year", "rate")


def conformed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row with its state, place name and coordinates as the reference tables have them."""
    rows = conform(clean_rows(spark, data_dir), read_table(spark, data_dir, "locations"), read_table(spark, data_dir, "states"))
    return rows.select(*CONFORMED)


VALUE_OUTLIERS_SQL = f"""WITH {CURRENT_CTE},
v AS (SELECT * FROM current WHERE value IS NOT NULL AND year BETWEEN 2010 AND 2020),
m AS (
  SELECT *, median(value) OVER w AS median, count(*) OVER w AS n_peers FROM v
  WINDOW w AS (PARTITION BY year, topic_id, stratification1, stratification2, data_value_type)
),
d AS (
  SELECT *, median(abs(value - median)) OVER (PARTITION BY year, topic_id, stratification1, stratification2, data_value_type) AS mad
  FROM m
)
SELECT location_id, year, topic_id, stratification1, stratification2, data_value_type, published_at, value, median, mad,
       0.6745 * (value - median) / mad AS score, n_peers
FROM d WHERE mad > 0 AND abs(0.6745 * (value - median) / mad) > 3.5"""

STRATUM_RATIOS_SQL = f"""WITH {CURRENT_CTE},
v AS (SELECT * FROM current WHERE value IS NOT NULL AND year BETWEEN 2010 AND 2020),
pairs AS (
  SELECT 'stratification1' AS dimension, a.stratification1 AS group_value, a.topic_id, a.data_value_type, a.year, a.value, b.value AS whole
  FROM v a JOIN v b USING (location_id, year, topic_id, stratification2, data_value_type)
  WHERE a.stratification1 <> 'Overall' AND b.stratification1 = 'Overall'
  UNION ALL
  SELECT 'stratification2', a.stratification2, a.topic_id, a.data_value_type, a.year, a.value, b.value
  FROM v a JOIN v b USING (location_id, year, topic_id, stratification1, data_value_type)
  WHERE a.stratification2 <> 'Overall' AND b.stratification2 = 'Overall'
)
SELECT dimension, group_value, topic_id, data_value_type, year, count(*) AS n_pairs, avg(value) AS group_mean,
       avg(whole) AS overall_mean, CASE WHEN avg(whole) <> 0 THEN avg(value) / avg(whole) END AS ratio
FROM pairs GROUP BY ALL"""

RATE_HOTSPOTS_SQL = f"""WITH {CLEAN_ROWS_CTE},
grid AS (
  SELECT topic_id, CAST(floor(x_lon) AS BIGINT) AS cell_lon, CAST(floor(y_lat) AS BIGINT) AS cell_lat, avg(data_value) AS avg_rate
  FROM clean WHERE x_lon IS NOT NULL AND y_lat IS NOT NULL AND NOT isnan(x_lon) AND NOT isnan(y_lat) GROUP BY ALL
),
whole AS (SELECT topic_id, count(*) AS n, avg(avg_rate) AS m, stddev_pop(avg_rate) AS s FROM grid GROUP BY topic_id),
near AS (
  SELECT a.topic_id, a.cell_lon, a.cell_lat, a.avg_rate, count(*) AS n_near, sum(b.avg_rate) AS total
  FROM grid a JOIN grid b ON a.topic_id = b.topic_id AND abs(a.cell_lon - b.cell_lon) <= 1 AND abs(a.cell_lat - b.cell_lat) <= 1
  GROUP BY ALL
),
scored AS (
  SELECT near.*, CASE WHEN n_near < n AND s > 1e-9 * abs(m)
                      THEN (total - m * n_near) / (s * sqrt((n * n_near - n_near * n_near) / (n - 1))) END AS z
  FROM near JOIN whole USING (topic_id)
)
SELECT topic_id, cell_lon, cell_lat, avg_rate, n_near, z,
       CASE WHEN z >= 1.96 THEN 'hot' WHEN z <= -1.96 THEN 'cold' ELSE 'none' END AS kind
FROM scored"""

CONFORMED_OBSERVATIONS_SQL = f"""WITH {CLEAN_ROWS_CTE},
matched AS (
  SELECT c.*, l.location_desc AS l_name, l.y_lat AS l_lat, l.x_lon AS l_lon,
         s.state_name AS s_name, s.y_lat AS s_lat, s.x_lon AS s_lon,
         CASE WHEN h.state_id IS NOT NULL THEN 'place' WHEN s.state_id IS NOT NULL THEN 'state'
              WHEN k.state_id IS NOT NULL THEN 'code' ELSE 'none' END AS place_match,
         coalesce(h.state_id, s.state_id, k.state_id) AS found
  FROM clean c LEFT JOIN locations l ON c.location_id = l.location_id LEFT JOIN states h ON l.state_id = h.state_id
  LEFT JOIN states s ON c.location_id = s.state_id
  LEFT JOIN (SELECT upper(regexp_replace(location_abbr, '^\\s+|\\s+$', '', 'g')) AS code, min(state_id) AS state_id FROM states GROUP BY 1) k
    ON upper(regexp_replace(c.location_abbr, '^\\s+|\\s+$', '', 'g')) = k.code
)
SELECT release_id, location_id, year, topic_id, stratification1, stratification2, data_value_type, data_value, place_match,
       st.location_abbr AS state_code, st.region,
       CASE place_match WHEN 'place' THEN l_name WHEN 'state' THEN s_name ELSE location_desc END AS place_name,
       CASE WHEN m.y_lat IS NOT NULL AND NOT isnan(m.y_lat) THEN m.y_lat
            WHEN place_match = 'place' THEN l_lat WHEN place_match = 'state' THEN s_lat ELSE m.y_lat END AS y_lat,
       CASE WHEN m.x_lon IS NOT NULL AND NOT isnan(m.x_lon) THEN m.x_lon
            WHEN place_match = 'place' THEN l_lon WHEN place_match = 'state' THEN s_lon ELSE m.x_lon END AS x_lon
FROM matched m LEFT JOIN states st ON m.found = st.state_id"""
