"""Restartable release loading and streams that resume from their checkpoint."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows
from trendcast.operators.cleaning import clean, rejected
from trendcast.operators.revisions import current_values
from trendcast.plans import groups, releases
from trendcast.plans.common import observations
from trendcast.sources.ingest import clean_table, ingest_releases, ledger, quarantine_table
from trendcast.sources.observations import read_table


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_ingest_twice_and_after_partial_load(spark, sf0001):
    obs = observations(spark, sf0001)
    rel = read_table(spark, sf0001, "releases")
    target = tempfile.mkdtemp(prefix="ingest-")
    first_release = rel.orderBy("published_at").limit(1)
    ingest_releases(spark, obs, first_release, target)
    assert ledger(spark, target).count() == 1
    out = ingest_releases(spark, obs, rel, target)
    again = ingest_releases(spark, obs, rel, target)
    assert sorted(_rows(out)) == sorted(_rows(again))
    assert_same_rows(_rows(clean_table(spark, target, obs.columns)), _rows(clean(obs)))
    assert_same_rows(_rows(quarantine_table(spark, target)), _rows(rejected(obs)))
    for r in out.collect():
        assert r["n_clean"] + r["n_rejected"] == r["n_lines"]


def _land(spark, obs, landing, release_ids):
    for rid in release_ids:
        obs.where(F.col("release_id") == rid).write.mode("append").parquet(landing)
