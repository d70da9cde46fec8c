"""Value versions, weighted rates, model choice and comparisons, against reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import assert_matches_sql
from trendcast.operators import breaks, calibration
from trendcast.operators import history as versions
from trendcast.operators import comparisons as peers
from trendcast.operators import selection as models
from trendcast.operators.filling import fill_series
from trendcast.operators.panel import panel_features, predict_panel, train_panel
from trendcast.operators.weighting import explain_change, latest_populations, stable_rates, weighted_rates
from trendcast.plans import comparisons, history, orders, selection, weighted

CASES = [
    (history.observation_history, history.OBSERVATION_HISTORY_SQL),
    (history.vintage_backtest, history.VINTAGE_BACKTEST_SQL),
    (weighted.population_weighted_rates, weighted.POPULATION_WEIGHTED_RATES_SQL),
    (weighted.deaths_forecast_job, weighted.DEATHS_FORECAST_SQL),
    (selection.model_selection_job, selection.MODEL_SELECTION_SQL),
    (comparisons.value_outliers, comparisons.VALUE_OUTLIERS_SQL),
    (comparisons.stratum_ratios, comparisons.STRATUM_RATIOS_SQL),
    (comparisons.rate_hotspots, comparisons.RATE_HOTSPOTS_SQL),
    (weighted.stable_place_rates, weighted.STABLE_RATES_SQL),
    (weighted.deaths_change_job, weighted.DEATHS_CHANGE_SQL),
    (selection.calibrated_forecast_job, selection.CALIBRATED_FORECAST_SQL),
    (selection.filled_series, selection.FILLED_SERIES_SQL),
    (orders.order_forecast_job, orders.ORDER_FORECAST_SQL),
    (comparisons.conformed_observations, comparisons.CONFORMED_OBSERVATIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


LINE = ("location_id bigint, year string, topic_id string, stratification1 string, stratification2 string, "
        "data_value_type string, data_value string, published_at timestamp, release_id bigint")


def lines(spark, *reports):
    """Lines of one place, made up for the test: (data year, value text, year of publication, release)."""
    return spark.createDataFrame([
        (1, str(y), "T1", "Overall", "Overall", "Crude", v, dt.datetime(at, 6, 1), r) for y, v, at, r in reports], LINE)


def test_versions_have_no_gaps_and_ignore_unchanged_resends(spark):
    sent = lines(spark, (2012, "10", 2014, 1), (2012, "10", 2014, 1), (2012, "10", 2015, 2), (2012, None, 2016, 3),
                 (2012, "12", 2017, 4), (2012, "11", 2017, 4))
    rows = versions.value_versions(sent).orderBy("version").collect()
    assert [(r["version"], r["data_value"], r["valid_from"].year, r["valid_to"] and r["valid_to"].year) for r in rows] == [
        (1, "10", 2014, 2016), (2, None, 2016, 2017), (3, "12", 2017, None)]
    at = versions.current_at(versions.value_versions(sent), dt.datetime(2015, 12, 31)).collect()
    assert [(r["data_value"], r["value"]) for r in at] == [("10", 10.0)]
    assert versions.current_at(versions.value_versions(sent), dt.datetime(2013, 1, 1)).count() == 0


def test_history_table_reads_back_as_of_a_date(spark, sf0001, tmp_path):
    from trendcast.plans.common import observations
    from trendcast.sources.history_table import read_as_of

    table = str(tmp_path / "history")
    history.observation_history(spark, sf0001, table)
    moment = dt.datetime(2018, 1, 1)
    seen = observations(spark, sf0001).where(F.col("published_at") <= F.lit(moment))
    from trendcast.operators.revisions import CELL, current_values

    expected = {tuple(r) for r in current_values(seen).select(*CELL, "data_value").collect()}
    assert {tuple(r) for r in read_as_of(spark, table, moment).select(*CELL, "data_value").collect()} == expected
    assert expected


def test_later_lines_never_change_an_earlier_forecast(spark):
    known = [(2010, "10", 2013, 1), (2011, "12", 2013, 1), (2012, "14", 2013, 1)]
    later = [(2011, "99", 2014, 2), (2013, "500", 2014, 2), (2014, "7", 2015, 3)]

    def forecasts(*sent):
        replay = versions.replay_forecasts(versions.value_versions(lines(spark, *sent)), ["topic_id"], [2014, 2016], 2010, 2016)
        return {(r["cutoff_year"], r["year"]): (r["n_known"], r["pred"], r["observed"]) for r in replay.collect()}

    rows = forecasts(*known, *later)
    assert rows == {(2014, 2014): (3, pytest.approx(18.0), 7.0)}
    # The years 2015 and 2016 have no value of their own here.
    assert forecasts(*known, (2014, "8", 2019, 4))[(2014, 2014)] == (3, pytest.approx(18.0), 8.0)


def test_repeated_lines_do_not_change_weighted_rates(spark):
    values = spark.createDataFrame([(1, 2010, "Men", "All", 10.0), (2, 2010, "Men", "All", 40.0), (3, 2010, "Men", "All", 99.0),
                                    (9, 2010, "Men", "All", 7.0)],
                                   "location_id bigint, year int, stratification1 string, stratification2 string, value double")
    places = spark.createDataFrame([(1, 5), (2, 5), (3, 6)], "location_id bigint, state_id bigint")
    people = spark.createDataFrame([(1, 1, 2010, "Men", "All", 100), (2, 1, 2010, "Men", "All", 300), (3, 2, 2010, "Men", "All", 100),
                                    (4, 3, 2010, "Men", "All", 50), (5, 3, 2010, "Men", "All", None)],
                                   "population_id bigint, location_id bigint, year int, stratification1 string, "
                                   "stratification2 string, population bigint")
    assert latest_populations(people).count() == 2
    by = ["year", "stratification1", "stratification2"]
    rows = {r["state_id"]: r[4:] for r in weighted_rates(values, places, people, "state_id", by).collect()}
    # (300 * 10 + 100 * 40) / 400; the third place's estimate was withdrawn.
    assert rows == {5: (17.5, 400, 2, 0), 6: (None, 0, 0, 1), None: (17.5, 400, 2, 1)}


def test_states_deaths_add_up_to_the_country(spark, sf0001):
    rows = weighted.deaths_forecast_job(spark, sf0001).collect()
    for topic in {r["topic_id"] for r in rows}:
        for year in (2021, 2030):
            of = [r for r in rows if r["topic_id"] == topic and r["year"] == year]
            states = sum(r["deaths"] for r in of if r["state_id"] is not None)
            assert [r["deaths"] for r in of if r["state_id"] is None] == [pytest.approx(states)]


def test_equal_errors_choose_the_simplest_model(spark):
    series = [("flat", y, 5.0) for y in range(2010, 2021)] + [("line", y, 2.0 * y) for y in range(2010, 2021)]
    # Off a straight line by so little that the quadratic is better by less than the tie allows.
    series += [("almost", y, 2.0 * y + 1e-9 * (y - 2010) ** 2) for y in range(2010, 2021)]
    series += [("curve", y, float((y - 2010) ** 2)) for y in range(2010, 2021)] + [("new", 2020, 1.0)]
    df = spark.createDataFrame(series, "place string, year int, rate double")
    rows = {r["place"]: r for r in models.select_models(df, ["place"], "year", "rate", [2018, 2019, 2020], 2030, 1.96).collect()}
    assert {p: r["model"] for p, r in rows.items()} == {"flat": "last", "line": "linear", "almost": "linear", "curve": "poly2"}
    assert rows["line"]["predicted_rate"] == pytest.approx(4060.0)
    assert rows["curve"]["predicted_rate"] == pytest.approx(400.0)


def broken_line(years, values, k):
    """Least squares with a bend at k, by numpy."""
    x = np.array(years, dtype=float) - k
    columns = np.stack([np.ones_like(x), np.minimum(x, 0), np.maximum(x, 0)], axis=1)
    fit, *_ = np.linalg.lstsq(columns, np.array(values), rcond=None)
    return fit, float(np.sum((columns @ fit - values) ** 2))


def test_trend_breaks_equal_a_search_by_brute_force(spark, sf0001):
    from trendcast.operators.aggregates import period_means
    from trendcast.plans.common import clean_rows

    keys = ["topic_id", "location_abbr"]
    series = {}
    for r in period_means(clean_rows(spark, sf0001), "year", "data_value", keys).collect():
        series.setdefault((r["topic_id"], r["location_abbr"]), []).append((r["year"], r["rate"]))
    found = {(r["topic_id"], r["location_abbr"]): r for r in comparisons.trend_breaks(spark, sf0001).collect()}
    assert set(found) == {k for k, points in series.items() if len(points) >= 5}
    for key, row in found.items():
        years, values = zip(*sorted(series[key]))
        tried = {k: broken_line(years, values, k) for k in years[2:-2]}
        least = min(sse for _, sse in tried.values())
        k = min(k for k, (_, sse) in tried.items() if sse <= least + 1e-6)
        assert row["break_year"] == k
        fit, sse = tried[k]
        assert (row["slope_before"], row["slope_after"]) == (pytest.approx(fit[1], rel=1e-6, abs=1e-6),
                                                            pytest.approx(fit[2], rel=1e-6, abs=1e-6))
        assert row["rmse_break"] == pytest.approx(math.sqrt(sse / len(years)), rel=1e-6, abs=1e-6)
        assert row["rmse_break"] <= row["rmse_line"] + 1e-9


def test_a_clean_bend_is_found(spark):
    df = spark.createDataFrame([("a", y, float(abs(y - 2014))) for y in range(2010, 2021)], "k string, year int, rate double")
    row = breaks.trend_breaks(df, ["k"], "year", "rate").first()
    assert (row["break_year"], row["n_periods"]) == (2014, 11)
    assert (row["slope_before"], row["slope_after"], row["rmse_break"]) == tuple(map(lambda v: pytest.approx(v, abs=1e-9), (-1.0, 1.0, 0.0)))


def test_groups_of_equal_values_have_no_outliers(spark):
    df = spark.createDataFrame([("same", 5.0)] * 9 + [("same", 500.0)] + [("mixed", float(v)) for v in (1, 2, 3, 4, 100)],
                               "k string, v double")
    rows = peers.outliers(df, ["k"], "v", 3.5).collect()
    assert [(r["k"], r["v"], r["median"], r["mad"], r["n_peers"]) for r in rows] == [("mixed", 100.0, 3.0, 1.0, 5)]
    assert rows[0]["score"] == pytest.approx(0.6745 * 97)


def test_cells_at_both_ends_of_the_map_are_not_neighbours(spark):
    df = spark.createDataFrame([("t", x, 10.0, v) for x, v in ((-179.5, 9.0), (-178.5, 9.0), (179.5, 1.0), (0.5, 1.0), (20.5, 1.0))],
                               "t string, x double, y double, v double")
    near = {r["cell_lon"]: r["n_near"] for r in peers.map_clusters(df, "t", "x", "y", "v").collect()}
    assert near == {-180: 2, -179: 2, 179: 1, 0: 1, 20: 1}


def test_panel_forecast_beats_group_means_and_ignores_the_target_year(spark, sf001):
    rows = [r for r in selection.panel_forecast(spark, sf001).collect()]
    assert rows and all(math.isfinite(r["pred"]) for r in rows)
    known = [r for r in rows if r["baseline"] is not None]

    def error(name):
        return math.sqrt(sum((r[name] - r["observed"]) ** 2 for r in known) / len(known))

    assert len(known) >= 1000 and error("pred") <= 0.7 * error("baseline")


def test_panel_scores_places_it_has_not_seen(spark):
    cells = [(p, g, y, 100.0 * p + y - 2010) for p in (1, 2, 3) for g in ("a", "b") for y in range(2010, 2020)]

    def predictions(value):
        df = spark.createDataFrame([*cells, (1, "a", 2020, value), (9, "a", 2020, value), (9, "new", 2020, value)],
                                   "place int, g string, year int, v double")
        features = panel_features(df, "place", ["g"], "year", "v", (2010, 2019), 2020)
        scored = predict_panel(train_panel(features), features.where("year = 2020"))
        return {(r["place"], r["g"]): r["pred"] for r in scored.collect()}

    first = predictions(1.0)
    assert len(first) == 3 and all(math.isfinite(v) for v in first.values())
    assert predictions(1e6) == first
    with pytest.raises(ValueError):
        empty = spark.createDataFrame([(1, "a", 2020, 1.0)], "place int, g string, year int, v double")
        panel_features(empty, "place", ["g"], "year", "v", (2010, 2019), 2020)


def test_gaps_are_filled_from_the_nearest_values(spark):
    df = spark.createDataFrame([("a", 2011, 10.0), ("a", 2014, 16.0), ("a", 2015, None), ("b", 2012, None), ("c", 2020, 1.0)],
                               "k string, year int, v double")
    rows = fill_series(df, ["k"], "year", "v", 2010, 2016).orderBy("year").collect()
    assert [(r["year"], r["v"], r["source"][0], r["gap"]) for r in rows] == [
        (2010, 10.0, "c", 1), (2011, 10.0, "r", 0), (2012, 12.0, "i", 1), (2013, 14.0, "i", 1), (2014, 16.0, "r", 0),
        (2015, 16.0, "c", 1), (2016, 16.0, "c", 2)]


def test_widths_cover_exactly_the_asked_share(spark):
    rng = np.random.default_rng(2)
    groups = {"one": [3.0], "ties": [1.0] * 95 + [2.0] * 5, "over": [1.0] * 94 + [2.0] * 6, "many": rng.exponential(size=40_000).tolist()}
    df = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, e double")
    found = {r["k"]: (r["width"], r["n_errors"]) for r in calibration.covering_widths(df, ["k"], "e").collect()}
    assert found == {k: (sorted(v)[-(-95 * len(v) // 100) - 1], len(v)) for k, v in groups.items()}


def test_years_behind_the_last_origin_change_no_band(spark):
    series = [(p, "t", y, float(p * 10 + (y * p) % 7)) for p in (1, 2, 3) for y in range(2005, 2021)]

    def forecasts(rows):
        df = spark.createDataFrame(rows, "p int, topic string, year int, v double").where("year <= 2020")
        return set(map(tuple, calibration.calibrated_forecasts(df, ["p", "topic"], ["topic"], "year", "v", (2010, 2020), (2021, 2030))[0].collect()))

    found = forecasts(series)
    assert len(found) == 30 and found == forecasts([*series, (1, "t", 2021, 1e9)])


def test_effects_add_up_and_single_causes_are_told_apart(spark):
    columns = "state int, {}y_0 double, y_1 double, o_0 double, o_1 double"
    rates = spark.createDataFrame([(1, "t", 10.0, 10.0, 50.0, 50.0), (2, "t", 10.0, 20.0, 50.0, 100.0), (3, "t", 1.0, None, 1.0, 1.0)],
                                  columns.format("topic string, "))
    people = spark.createDataFrame([(1, 1e5, 2e5, 1e5, 2e5), (2, 1e5, 1e5, 1e5, 1e5), (3, 1e5, 1e5, 1e5, 1e5)], columns.format(""))
    rows = {r["state"]: [round(v, 6) for v in r[2:]] for r in explain_change(rates, people, "state", "topic", ["y", "o"]).collect()}
    assert rows == {1: [60, 120, 60, 0, 0], 2: [60, 120, 0, 0, 60], None: [120, 240, 60, 0, 60]}


def test_small_places_move_further_toward_their_state(spark):
    values = spark.createDataFrame([(i, 2010, "O", "O", "t", v) for i, v in enumerate((900.0, 500.0, 100.0, 900.0))],
                                   "location_id long, year int, stratification1 string, stratification2 string, topic string, value double")
    places = spark.createDataFrame([(i, 7) for i in range(4)], "location_id long, state_id long")
    people = spark.createDataFrame([(i, i, 2010, "O", "O", n) for i, n in enumerate((100_000, 50_000, 90_000, 50))],
                                   "population_id long, location_id long, year int, stratification1 string, stratification2 string, population long")
    rows = {r["location_id"]: r for r in stable_rates(values, places, people, "state_id", ["topic"]).collect()}
    assert rows[3]["own_share"] < rows[1]["own_share"] < rows[2]["own_share"] < rows[0]["own_share"] < 1
    assert all(min(r["rate"], r["state_rate"]) <= r["stable_rate"] <= max(r["rate"], r["state_rate"]) for r in rows.values())
