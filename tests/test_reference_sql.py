"""Each query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from support import assert_matches_sql
from trendcast.plans import groups, jobs, national, profiles, releases, scenarios, series

CASES = [
    (series.yearly_mean, series.YEARLY_MEAN_SQL),
    (series.group_yearly_mean, series.GROUP_YEARLY_MEAN_SQL),
    (series.stratum_yearly_mean, series.STRATUM_YEARLY_MEAN_SQL),
    (series.topic_yearly_mean, series.TOPIC_YEARLY_MEAN_SQL),
    (series.place_yearly_mean, series.PLACE_YEARLY_MEAN_SQL),
    (series.level_yearly_mean, series.LEVEL_YEARLY_MEAN_SQL),
    (series.location_series, series.LOCATION_SERIES_SQL),
    (series.distinct_locations, series.DISTINCT_LOCATIONS_SQL),
    (series.group_support, series.GROUP_SUPPORT_SQL),
    (series.location_ranking, series.LOCATION_RANKING_SQL),
    (series.top_locations, series.TOP_LOCATIONS_SQL),
    (series.stratum_ranking, series.STRATUM_RANKING_SQL),
    (series.top_places, series.TOP_PLACES_SQL),
    (series.location_stratum_ranking, series.LOCATION_STRATUM_RANKING_SQL),
    (series.grid_means, series.GRID_MEANS_SQL),
    (profiles.clean_observations, profiles.CLEAN_OBSERVATIONS_SQL),
    (profiles.rejected_rows, profiles.REJECTED_ROWS_SQL),
    (profiles.schema_report, profiles.SCHEMA_REPORT_SQL),
    (profiles.column_summary, profiles.COLUMN_SUMMARY_SQL),
    (profiles.missing_counts, profiles.MISSING_COUNTS_SQL),
    (profiles.raw_missing_counts, profiles.RAW_MISSING_COUNTS_SQL),
    (national.linear_fit, national.LINEAR_FIT_SQL),
    (national.linear_metrics, national.LINEAR_METRICS_SQL),
    (national.linear_forecast, national.LINEAR_FORECAST_SQL),
    (national.poly_fit, national.POLY_FIT_SQL),
    (national.poly_metrics, national.POLY_METRICS_SQL),
    (national.poly_forecast, national.POLY_FORECAST_SQL),
    (national.linear_backtest, national.LINEAR_BACKTEST_SQL),
    (national.poly_backtest, national.POLY_BACKTEST_SQL),
    (groups.location_forecast, groups.LOCATION_FORECAST_SQL),
    (groups.place_forecast, groups.PLACE_FORECAST_SQL),
    (groups.stratum_forecast, groups.STRATUM_FORECAST_SQL),
    (groups.location_stratum_forecast, groups.LOCATION_STRATUM_FORECAST_SQL),
    (groups.topic_location_forecast, groups.TOPIC_LOCATION_FORECAST_SQL),
    (groups.location_horizon_forecast, groups.LOCATION_HORIZON_FORECAST_SQL),
    (groups.location_metrics, groups.LOCATION_METRICS_SQL),
    (groups.location_trend_ranking, groups.LOCATION_TREND_RANKING_SQL),
    (groups.location_poly_forecast, groups.LOCATION_POLY_FORECAST_SQL),
    (groups.location_backtest, groups.LOCATION_BACKTEST_SQL),
    (releases.current_observations, releases.CURRENT_OBSERVATIONS_SQL),
    (releases.current_yearly_mean, releases.CURRENT_YEARLY_MEAN_SQL),
    (releases.revision_changes, releases.REVISION_CHANGES_SQL),
    (releases.duplicate_lines, releases.DUPLICATE_LINES_SQL),
    (releases.release_quality, releases.RELEASE_QUALITY_SQL),
    (releases.release_ingest, releases.RELEASE_INGEST_SQL),
    (scenarios.forecast_horizon, scenarios.FORECAST_HORIZON_SQL),
    (scenarios.scenario_location_forecast, scenarios.SCENARIO_LOCATION_FORECAST_SQL),
    (jobs.explore_job, jobs.EXPLORE_JOB_SQL),
    (jobs.csv_sink, jobs.CSV_SINK_SQL),
    (series.level_overlap, series.LEVEL_OVERLAP_SQL),
    (releases.release_lag, releases.RELEASE_LAG_SQL),
    (groups.place_poly_forecast, groups.PLACE_POLY_FORECAST_SQL),
    (series.place_ranking, series.PLACE_RANKING_SQL),
    (scenarios.scenario_report, scenarios.SCENARIO_REPORT_SQL),
    (scenarios.invalid_horizons, scenarios.INVALID_HORIZONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)
