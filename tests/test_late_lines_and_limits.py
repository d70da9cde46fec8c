"""Late lines, constant series, time zones and CSV headers. All rows here are made up."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows
from trendcast.functions.parsing import utc_time
from trendcast.operators.cleaning import clean
from trendcast.operators.revisions import current_values
from trendcast.plans import national
from trendcast.plans.common import observations
from trendcast.sources.current_table import read_current_table, upsert_current
from trendcast.sources.ingest import clean_table, ingest_releases
from trendcast.sources.observations import read_csv, read_table


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_lines_that_arrive_after_their_release_was_loaded(spark, sf0001):
    lines, releases = observations(spark, sf0001), read_table(spark, sf0001, "releases")
    last = releases.agg(F.max("release_id")).first()[0]
    early = lines.where(F.col("release_id") != last)
    target = tempfile.mkdtemp(prefix="late-")
    ingest_releases(spark, early, releases, target)
    ingest_releases(spark, lines, releases, target)
    assert_same_rows(_rows(clean_table(spark, target, lines.columns)), _rows(clean(lines)))
    with pytest.raises(ValueError, match="fewer lines"):
        ingest_releases(spark, early, releases, target)


def test_cells_of_one_release_in_two_upserts(spark, sf0001):
    lines, table = observations(spark, sf0001), tempfile.mkdtemp(prefix="late-cells-")
    upsert_current(spark, table, lines.where("location_id % 2 = 0"))
    upsert_current(spark, table, lines)
    assert_same_rows(_rows(read_current_table(spark, table)), _rows(current_values(lines)))


@pytest.mark.parametrize("degree", [1, 2])
def test_constant_series_with_uneven_counts_has_no_r2(spark, degree):
    years = spark.range(2010, 2021).select(F.col("id").cast("int").alias("year"))
    copies = years.select("year", F.explode(F.sequence(F.lit(1), F.col("year") % 7 + 3)), F.lit(412.3).alias("rate"))
    series = copies.groupBy("year").agg((F.sum("rate") / F.count("*")).alias("death_rate"), F.count("*").alias("n_rows"))
    assert national.fit_table(series, degree, (2010, 2020)).select("r2").first()[0] is None
    rising = series.withColumn("death_rate", F.col("death_rate") + F.col("year") * 1e-4)
    assert national.fit_table(rising, degree, (2010, 2020)).select("r2").first()[0] == pytest.approx(1, abs=1e-6)


def test_utc_time_in_the_hour_when_clocks_go_back(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    moments = [1604212200, 1604215800]  # 06:30 and 07:30 UTC on 2020-11-01, both 01:30 in New York
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        texts = spark.createDataFrame([(m,) for m in moments], "s long").select(
            utc_time(F.timestamp_seconds("s")).cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [t[0] for t in texts] == [datetime.fromtimestamp(m, timezone.utc).strftime("%Y-%m-%d %H:%M:%S") for m in moments]


def test_swapped_csv_columns_are_an_error(spark):
    folder = tempfile.mkdtemp(prefix="swapped-")
    spark.createDataFrame([("QD", "2014")], "code string, year string").write.mode("overwrite").option("header", "true").csv(folder)
    schema = spark.createDataFrame([], "year string, code string").schema
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, folder, schema).collect()
