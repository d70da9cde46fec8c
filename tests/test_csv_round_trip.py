"""Header CSV written and read back with the observation schema keeps every value."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

from trendcast.sources.observations import OBSERVATION_SCHEMA, read_csv, read_table, write_csv


def _line(**values):
    base = {f.name: None for f in OBSERVATION_SCHEMA.fields}
    base.update(values)
    return tuple(base[f.name] for f in OBSERVATION_SCHEMA.fields)


def test_round_trip_keeps_awkward_values(spark):
    # Made-up lines with awkward text and numbers, for the test only.
    rows = [
        _line(year=" 2014", location_desc='Name, with "quotes"', data_value=" 312.4 ",
              data_value_footnote="two\nlines, and a comma", y_lat=float("nan"), x_lon=float("inf"),
              location_id=2**62, release_id=1, published_at=dt.datetime(2020, 1, 2, 3, 4, 5, 123456)),
        _line(year="2010 - 2019", location_desc="Zoë Ærøskøbing 東京 ☃", y_lat=-0.0, x_lon=float("-inf"),
              release_id=2, published_at=dt.datetime(2013, 4, 29, 5, 52, 16)),
        _line(year=None, data_value="NaN", y_lat=1e-300, x_lon=123456789.123456789, release_id=3,
              published_at=dt.datetime(2024, 12, 31, 23, 59, 59, 999999)),
    ]
    df = spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    folder = tempfile.mkdtemp(prefix="csv-")
    write_csv(df, folder)
    back = {r["release_id"]: r for r in read_csv(spark, folder, OBSERVATION_SCHEMA).collect()}
    for original in df.collect():
        got = back[original["release_id"]]
        for field in OBSERVATION_SCHEMA.fields:
            a, b = original[field.name], got[field.name]
            if isinstance(a, float) and math.isnan(a):
                assert math.isnan(b), field.name
            else:
                assert a == b, (field.name, a, b)


def test_files_without_line_breaks_are_shared_between_tasks(spark):
    rows = [_line(year="2014", location_desc='Name, with "quotes" ' * 20, data_value=str(i), release_id=i) for i in range(2000)]
    df = spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    folder = tempfile.mkdtemp(prefix="csv-")
    write_csv(df.coalesce(1), folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        back = read_csv(spark, folder, OBSERVATION_SCHEMA, line_breaks=False)
        assert back.rdd.getNumPartitions() > 4
        assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
        assert read_csv(spark, folder, OBSERVATION_SCHEMA).rdd.getNumPartitions() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_inference_without_schema(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(f"{folder}/part.csv", "w", encoding="utf-8") as f:
        f.write("year,data_value,n\n2014,1.5,3\n2015,NA,4\n")
    df = read_csv(spark, folder)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    assert types == {"year": "int", "data_value": "string", "n": "int"}


def test_header_names_in_snake_case():
    from trendcast.sources.observations import snake_case

    cases = {
        "Year": "year", "LocationAbbr": "location_abbr", "Data_Value": "data_value",
        "Data_Value_Footnote_Symbol": "data_value_footnote_symbol", "StratificationCategory1": "stratification_category1",
        "Stratification1": "stratification1", "TopicID": "topic_id", "LocationID": "location_id",
        "Y_lat": "y_lat", "X_lon": "x_lon", "location_abbr": "location_abbr", " Note ": "note",
    }
    assert {k: snake_case(k) for k in cases} == cases


def test_compressed_files_read_the_same(spark, sf0001):
    lines = read_table(spark, sf0001, "observations").limit(500).cache()
    folder = tempfile.mkdtemp(prefix="csv-gzip-")
    write_csv(lines, folder, compression="gzip")
    assert [f for f in os.listdir(folder) if f.endswith(".csv.gz")] and not [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert read_csv(spark, folder, OBSERVATION_SCHEMA).exceptAll(lines.replace("", None)).count() == 0
