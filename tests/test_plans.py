"""Physical plans: one scan, pushed filters, pruned columns, no Python in the data path."""

from __future__ import annotations

from trendcast.plans import groups, national, series


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_group_forecast_scans_once_without_python(spark, sf001):
    text = plan_text(groups.location_forecast(spark, sf001))
    assert text.count("FileScan parquet") == 1
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "PushedFilters: [IsNotNull(year), IsNotNull(data_value)" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(series.yearly_mean(spark, sf001))
    read = text[text.index("ReadSchema: struct<"):].split(">", 1)[0]
    assert "year" in read and "data_value" in read
    assert "location_desc" not in read and "data_value_footnote" not in read


def test_polynomial_fit_stays_in_the_jvm(spark, sf001):
    text = plan_text(national.poly_forecast(spark, sf001))
    assert "Python" not in text
    assert text.count("FileScan parquet") == 1


def test_typed_period_prunes_partitions(spark):
    import tempfile

    from trendcast.operators.cleaning import clean

    folder = tempfile.mkdtemp(prefix="by-year-") + "/table"
    # Made-up typed lines, stored partitioned by year.
    rows = [(y, f"{100 + y % 7}.5", "AA") for y in range(2000, 2025) for _ in range(3)]
    spark.createDataFrame(rows, "year int, data_value string, location_abbr string") \
        .write.partitionBy("year").parquet(folder)
    cleaned = clean(spark.read.parquet(folder))
    text = plan_text(cleaned)
    assert "PartitionFilters: [isnotnull(year" in text and "(year#" in text and ">= 2010" in text
    assert sorted({r["year"] for r in cleaned.collect()}) == list(range(2010, 2021))


def test_every_shuffle_follows_a_partial_aggregate(spark, sf001):
    """A hot key cannot overload a reducer: rows are combined before each exchange."""
    for query in (groups.location_forecast, groups.place_forecast, series.group_support):
        lines = plan_text(query(spark, sf001)).splitlines()
        exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
        assert len(exchanges) >= 2, query.__name__
        for i in exchanges:
            below = "\n".join(lines[i + 1:i + 3])
            assert "partial_" in below, f"{query.__name__}: {lines[i].strip()}"
