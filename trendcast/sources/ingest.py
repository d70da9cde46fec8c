"""Restartable loading of release files into a clean table and a quarantine.

Each release's lines are labelled once and split into kept rows and
quarantined lines. A ledger records what was loaded (see ``release_ledger``):
releases whose lines have not changed are skipped, others are loaded again in
place of what was there. A stop at any point leaves the tables as they were.

All pending releases are loaded in one Spark job rather than one job per
file: the tables are keyed by release, so the end state does not depend on
the order in which releases are written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.operators.cleaning import (
    DEFAULT_RULES,
    REJECT_COLUMNS,
    CleaningRules,
    clean_from_labelled,
    label,
    rejected_from_labelled,
)
from trendcast.sources.checkpoints import materialize
from trendcast.sources.release_ledger import (
    ENTRY,
    changed_releases,
    latest_loads,
    next_load,
    read_or_empty,
    release_contents,
)

LEDGER_SCHEMA = f"{ENTRY}, published_at timestamp, n_clean bigint, n_rejected bigint"


def _entries(spark: SparkSession, target_dir: str) -> DataFrame:
    return read_or_empty(spark, os.path.join(target_dir, "loaded"), LEDGER_SCHEMA)


def ledger(spark: SparkSession, target_dir: str) -> DataFrame:
    """Releases loaded so far, with their line counts."""
    return latest_loads(_entries(spark, target_dir)).select("release_id", "published_at", "n_lines", "n_clean", "n_rejected")


def _loaded_rows(spark: SparkSession, target_dir: str, name: str) -> DataFrame:
    """Rows of each release's latest load."""
    loads = latest_loads(_entries(spark, target_dir)).select("release_id", "load")
    return spark.read.parquet(os.path.join(target_dir, name)).join(loads, ["release_id", "load"], "left_semi")


def clean_table(spark: SparkSession, target_dir: str, columns: list[str]) -> DataFrame:
    """The clean table in its original column order."""
    return _loaded_rows(spark, target_dir, "clean").select(*columns)


def quarantine_table(spark: SparkSession, target_dir: str) -> DataFrame:
    """The quarantine table in its original column order."""
    return _loaded_rows(spark, target_dir, "quarantine").select(*REJECT_COLUMNS, "year", "data_value", "reason")


def ingest_releases(spark: SparkSession, lines: DataFrame, releases: DataFrame, target_dir: str,
                    rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Load every listed release whose lines are new or changed; return the ledger.

    ``lines`` are raw observation lines carrying ``release_id``; ``releases``
    lists the release files with ``published_at``. All lines of a listed
    release must be given. Releases with no lines are recorded with zero counts.
    """
    listed = releases.select("release_id", "published_at")
    contents = listed.join(release_contents(lines), "release_id", "left").withColumn("n_lines", F.coalesce("n_lines", F.lit(0)))
    entries = _entries(spark, target_dir)
    pending = materialize(changed_releases(contents, latest_loads(entries)))
    if pending.isEmpty():
        return ledger(spark, target_dir)
    number, load = next_load(entries)
    todo = lines.join(pending.select("release_id"), "release_id", "left_semi")
    # Each output is computed from the source directly: two scans of the
    # pending releases cost less than holding all their lines in a cache.
    labelled = label(todo, rules)
    outputs = {"clean": clean_from_labelled(labelled, lines.columns, rules),
               "quarantine": rejected_from_labelled(labelled, rules)}
    for name, df in outputs.items():
        # Files follow the size of the data: small releases get one each, and
        # a release holding a large share of the lines is split over tasks.
        (df.withColumn("load", F.lit(load)).hint("rebalance", "release_id")
         .write.mode("append").partitionBy("release_id").parquet(os.path.join(target_dir, name)))
    # The clean count comes from the written rows of this load.
    n_clean = (read_or_empty(spark, os.path.join(target_dir, "clean"), "release_id bigint, load string")
               .where(F.col("load") == load).groupBy("release_id").agg(F.count(F.lit(1)).alias("n_clean")))
    loaded = (pending.join(n_clean, "release_id", "left").withColumn("n_clean", F.coalesce("n_clean", F.lit(0)))
              .withColumns({"n_rejected": F.col("n_lines") - F.col("n_clean"), "load_number": F.lit(number).cast("bigint"),
                            "load": F.lit(load)}))
    order = [c.split()[0] for c in LEDGER_SCHEMA.replace("decimal(38,0)", "decimal").split(", ")]
    loaded.select(*order).coalesce(1).write.mode("append").parquet(os.path.join(target_dir, "loaded"))
    return ledger(spark, target_dir)
