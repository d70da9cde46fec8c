"""Release-level views: current values, revisions, repeats, quality, ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.functions.parsing import parse_period, utc_time
from trendcast.operators import quality, revisions
from trendcast.operators.aggregates import sort_bounded
from trendcast.plans.common import HISTORY, TYPED_LINES_CTE, observations, scratch_dir
from trendcast.sources.current_table import upsert_current
from trendcast.sources.ingest import ingest_releases
from trendcast.sources.observations import read_table


def current_observations(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """One row per cell with its latest reported value and line count.

    The lines are upserted into a current-value table (a fresh folder under
    the session's checkpoint folder unless ``table_dir`` names one), and the
    table is returned.
    """
    table = table_dir or scratch_dir(spark, "current")
    return upsert_current(spark, table, observations(spark, data_dir))


def current_yearly_mean(spark: SparkSession, data_dir: str, history: tuple[int, int] = HISTORY) -> DataFrame:
    """National yearly mean over current values, each cell counted once."""
    current = revisions.current_values(observations(spark, data_dir))
    kept = current.where(F.col("year").between(*history) & F.col("value").isNotNull())
    out = kept.groupBy("year").agg(F.avg("value").alias("death_rate"), F.count(F.lit(1)).alias("n_cells"))
    return sort_bounded(out, "year")


def revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose value changed between releases, with first and latest value."""
    return revisions.revision_changes(observations(spark, data_dir))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release, lines sent more than once identically."""
    return revisions.duplicate_lines(observations(spark, data_dir))


def release_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release file: lines kept and lines rejected by reason."""
    return quality.release_quality(observations(spark, data_dir), read_table(spark, data_dir, "releases"))


def release_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release, its lines by lag: publication year minus data year.

    Lines whose year does not read as a year form a NULL lag of their own, so
    every line of a release is counted once. The publication year is taken
    in UTC, whatever the session's time zone.
    """
    lines = observations(spark, data_dir)
    lag = (F.year(utc_time("published_at")) - parse_period(F.col("year"))).cast("int")
    return lines.groupBy("release_id", lag.alias("lag")).agg(F.count(F.lit(1)).alias("n_lines"))


def release_ingest(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load all releases into clean and quarantine tables; return the ledger.

    Without ``target_dir`` the tables go to a fresh folder under the session's
    checkpoint folder.
    """
    target = target_dir or scratch_dir(spark, "ingest")
    return ingest_releases(spark, observations(spark, data_dir), read_table(spark, data_dir, "releases"), target)


# Reference SQL (DuckDB) for the queries above.
_CELL = "location_id, _year, topic_id, stratification1, stratification2, data_value_type"

CURRENT_CTE = f"""{TYPED_LINES_CTE},
cells AS (
  SELECT * FROM typed
  WHERE location_id IS NOT NULL AND _year IS NOT NULL AND topic_id IS NOT NULL
    AND stratification1 IS NOT NULL AND stratification2 IS NOT NULL AND data_value_type IS NOT NULL
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY {_CELL} ORDER BY published_at DESC, data_value DESC NULLS LAST) AS _last,
    row_number() OVER (PARTITION BY {_CELL} ORDER BY published_at ASC, data_value ASC NULLS FIRST) AS _first,
    count(*) OVER (PARTITION BY {_CELL}) AS n_lines
  FROM cells
),
current AS (
  SELECT location_id, _year AS year, topic_id, stratification1, stratification2, data_value_type, data_value,
         CASE WHEN isfinite(_value) THEN _value END AS value, release_id, published_at, n_lines
  FROM ranked WHERE _last = 1
)"""

CURRENT_OBSERVATIONS_SQL = f"WITH {CURRENT_CTE} SELECT * FROM current"

CURRENT_YEARLY_MEAN_SQL = f"""WITH {CURRENT_CTE}
SELECT year, avg(value) AS death_rate, count(*) AS n_cells FROM current
WHERE year BETWEEN 2010 AND 2020 AND value IS NOT NULL GROUP BY year ORDER BY year"""

REVISION_CHANGES_SQL = f"""WITH {CURRENT_CTE},
counted AS (
  SELECT {_CELL}, count(DISTINCT data_value) + max(CASE WHEN data_value IS NULL THEN 1 ELSE 0 END) AS n_values
  FROM cells GROUP BY {_CELL}
),
firsts AS (SELECT {_CELL}, data_value AS first_value, published_at AS first_published_at FROM ranked WHERE _first = 1),
lasts AS (SELECT {_CELL}, data_value AS latest_value, published_at AS latest_published_at FROM ranked WHERE _last = 1)
SELECT location_id, _year AS year, topic_id, stratification1, stratification2, data_value_type,
       first_value, first_published_at, latest_value, latest_published_at, CAST(n_values AS BIGINT) AS n_values
FROM counted JOIN firsts USING ({_CELL}) JOIN lasts USING ({_CELL})
WHERE n_values >= 2"""

DUPLICATE_LINES_SQL = """
SELECT release_id, CAST(sum(c) AS BIGINT) AS n_lines, count(*) AS n_distinct, CAST(sum(c) - count(*) AS BIGINT) AS n_extra
FROM (SELECT *, count(*) AS c FROM observations GROUP BY ALL)
GROUP BY release_id HAVING sum(c) > count(*)"""

_REASON_COUNTS_CTE = f"""{TYPED_LINES_CTE},
counts AS (
  SELECT release_id, count(*) AS n_lines, count_if(_reason IS NULL) AS n_clean,
         count_if(_reason = 'bad_year') AS n_bad_year, count_if(_reason = 'out_of_window') AS n_out_of_window,
         count_if(_reason = 'missing_value') AS n_missing_value, count_if(_reason = 'not_finite') AS n_not_finite
  FROM labelled GROUP BY release_id
)"""

RELEASE_QUALITY_SQL = f"""WITH {_REASON_COUNTS_CTE}
SELECT r.release_id, r.published_at,
       CAST(coalesce(n_lines, 0) AS BIGINT) AS n_lines, CAST(coalesce(n_clean, 0) AS BIGINT) AS n_clean,
       CAST(coalesce(n_bad_year, 0) AS BIGINT) AS n_bad_year,
       CAST(coalesce(n_out_of_window, 0) AS BIGINT) AS n_out_of_window,
       CAST(coalesce(n_missing_value, 0) AS BIGINT) AS n_missing_value,
       CAST(coalesce(n_not_finite, 0) AS BIGINT) AS n_not_finite
FROM releases r LEFT JOIN counts c ON r.release_id = c.release_id"""

RELEASE_LAG_SQL = f"""WITH {TYPED_LINES_CTE}
SELECT release_id, CAST(year(timezone('UTC', published_at)) - _year AS INTEGER) AS lag, count(*) AS n_lines
FROM typed GROUP BY release_id, lag"""

RELEASE_INGEST_SQL = f"""WITH {_REASON_COUNTS_CTE}
SELECT r.release_id, r.published_at, CAST(coalesce(n_lines, 0) AS BIGINT) AS n_lines,
       CAST(coalesce(n_clean, 0) AS BIGINT) AS n_clean, CAST(coalesce(n_lines - n_clean, 0) AS BIGINT) AS n_rejected
FROM releases r LEFT JOIN counts c ON r.release_id = c.release_id"""
