"""Tying rows to known places and states, whatever their codes, names and coordinates look like."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _lookup(table: DataFrame, key: str | Column, least: str, *columns: str) -> DataFrame:
    """One row per non-NULL key: the one with the lowest ``least`` value."""
    key = F.col(key) if isinstance(key, str) else key
    rows = table.select(key.alias("_key"), F.struct(least, *columns).alias("_row")).where(F.col("_key").isNotNull())
    return rows.groupBy("_key").agg(F.min("_row").alias("_row"))


def _code(column: str) -> Column:
    """A state code without outer white space, in upper case."""
    return F.upper(F.regexp_replace(F.col(column), r"^\s+|\s+$", ""))


def conform(rows: DataFrame, places: DataFrame, states: DataFrame) -> DataFrame:
    """Each row with the state and place it belongs to; none is dropped or repeated.

    ``place_match`` tells how the state was found: ``place`` (the id is a known
    place of a known state), ``state`` (the id is a state's), ``code`` (the
    state code, white space and case ignored) or ``none``. Adds ``state_code``,
    ``region`` and ``place_name``, and fills missing coordinates from the place
    or state that the id named.

    Each lookup table has one row per key. They are joined one after the
    other; Spark broadcasts those that are small enough.
    """
    by_id = _lookup(states, "state_id", "state_id", "location_abbr", "region", "state_name", "y_lat", "x_lon")
    by_code = _lookup(states, _code("location_abbr"), "state_id", "location_abbr", "region")
    known = _lookup(places, "location_id", "location_id", "state_id", "location_desc", "y_lat", "x_lon")
    home = known.join(by_id.select(F.col("_key").alias("_state"), F.col("_row").alias("_home")),
                      F.col("_row.state_id") == F.col("_state")).select(
        F.col("_key").alias("_place_id"), F.col("_row").alias("_place"), "_home")
    states_by_id = by_id.select(F.col("_key").alias("_state_id"), F.col("_row").alias("_state"))
    states_by_code = by_code.select(F.col("_key").alias("_state_code"), F.col("_row").alias("_coded"))
    found = (rows.join(home, rows["location_id"] == F.col("_place_id"), "left")
             .join(states_by_id, rows["location_id"] == F.col("_state_id"), "left")
             .join(states_by_code, _code("location_abbr") == F.col("_state_code"), "left"))
    place, state, coded = (F.col(c).isNotNull() for c in ("_place", "_state", "_coded"))

    def first_of(from_place: str, from_state: str, from_code: str | None) -> Column:
        value = F.when(place, F.col(from_place)).when(state, F.col(from_state))
        return value if from_code is None else value.when(coded, F.col(from_code))

    def coordinate(name: str) -> Column:
        return F.coalesce(F.when(~F.isnan(name), F.col(name)), first_of(f"_place.{name}", f"_state.{name}", None), F.col(name))

    return found.withColumns({
        "place_match": F.when(place, "place").when(state, "state").when(coded, "code").otherwise("none"),
        "state_code": first_of("_home.location_abbr", "_state.location_abbr", "_coded.location_abbr"),
        "region": first_of("_home.region", "_state.region", "_coded.region"),
        "place_name": F.when(place | state, first_of("_place.location_desc", "_state.state_name", None)).otherwise(F.col("location_desc")),
        "y_lat": coordinate("y_lat"),
        "x_lon": coordinate("x_lon"),
    }).drop("_place_id", "_place", "_home", "_state_id", "_state", "_state_code", "_coded")
