"""Current values per cell, revision lists and repeated lines on built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from trendcast.operators import revisions
from trendcast.sources.observations import OBSERVATION_SCHEMA

T1 = dt.datetime(2015, 1, 1)
T2 = dt.datetime(2016, 1, 1)


def line(year, value, release, at, place=7, strat="Men"):
    base = {f.name: None for f in OBSERVATION_SCHEMA.fields}
    base.update(year=year, data_value=value, release_id=release, published_at=at, location_id=place,
                topic_id="T1", stratification1=strat, stratification2="Overall",
                data_value_type="Age-adjusted", location_abbr="QA")
    return tuple(base[f.name] for f in OBSERVATION_SCHEMA.fields)


@pytest.fixture
def lines(spark):
    # Made-up release lines for one place, with revisions, ties and repeats.
    rows = [
        line("2014", "10.0", 1, T1),
        line("2014.0", "12.5", 2, T2),       # same cell, later revision
        line(" 2014", "11.0", 1, T1),        # same cell, older: never wins
        line("2015", "5.0", 1, T1),
        line("2015", None, 2, T2),           # latest line has no value
        line("2016", "7.0", 2, T2),
        line("2016", "9.0", 2, T2),          # tie at one time: greatest text wins
        line("2016", "7.0", 2, T2),          # identical repeat
        line("bad", "1.0", 1, T1),           # no year: not a cell
        line("2017", "3.0", 1, T1, place=None),
    ]
    return spark.createDataFrame(rows, OBSERVATION_SCHEMA)


def test_current_values(lines):
    got = {r["year"]: (r["data_value"], r["value"], r["release_id"], r["n_lines"])
           for r in revisions.current_values(lines).collect()}
    assert got == {2014: ("12.5", 12.5, 2, 3), 2015: (None, None, 2, 2), 2016: ("9.0", 9.0, 2, 3)}


def test_merge_is_order_free(lines):
    first = lines.where("release_id = 1")
    second = lines.where("release_id = 2")
    merged = revisions.merge_current(revisions.current_values(second), revisions.current_values(first))
    direct = revisions.current_values(lines)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, direct.collect()))
    again = revisions.merge_current(merged, revisions.current_values(lines.limit(0)))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, direct.collect()))


def test_revision_changes(lines):
    got = {r["year"]: (r["first_value"], r["latest_value"], r["n_values"])
           for r in revisions.revision_changes(lines).collect()}
    assert got == {2014: ("10.0", "12.5", 3), 2015: ("5.0", None, 2), 2016: ("7.0", "9.0", 2)}


def test_duplicate_lines(lines):
    got = [tuple(r) for r in revisions.duplicate_lines(lines).collect()]
    assert got == [(2, 5, 4, 1)]


def test_duplicate_lines_compares_each_column(spark):
    rows = [
        (1, "ab", "c", 0.0), (1, "a", "bc", 0.0), (1, "", None, 0.0), (1, None, "", 0.0), (1, None, None, 0.0), (1, "ab", "c", 1.0),
        (2, None, "x", -0.0), (2, None, "x", 0.0), (2, "x", None, 0.0), (2, "y", "z", float("nan")), (2, "y", "z", float("nan")),
        (None, "a", "b", None), (None, "a", "b", None),
    ]
    found = revisions.duplicate_lines(spark.createDataFrame(rows, "release_id long, a string, b string, x double"))
    assert {tuple(r) for r in found.collect()} == {(2, 5, 3, 2), (None, 2, 1, 1)}


def test_upsert_current_table(spark, lines):
    import tempfile

    from trendcast.sources.current_table import read_current_table, upsert_current

    table = tempfile.mkdtemp(prefix="current-")
    newer = lines.where("release_id = 2")
    older = lines.where("release_id = 1")
    upsert_current(spark, table, newer)
    after_older = sorted(map(tuple, upsert_current(spark, table, older).collect()))
    again = sorted(map(tuple, upsert_current(spark, table, lines).collect()))
    direct = sorted(map(tuple, revisions.current_values(lines).collect()))
    assert after_older == direct
    assert again == direct
    assert sorted(map(tuple, read_current_table(spark, table).collect())) == direct
