"""Which releases a table holds, and in which state.

A ledger row records one load of one release: how many lines it had and an
order-free hash sum of them. A release is loaded again when either differs, so
lines that arrive after their release was first listed are never lost. Rows of
a table carry the token of their load; readers keep those of each release's
latest load, so a load becomes visible as a whole, with its ledger entry.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

ENTRY = "release_id bigint, n_lines bigint, content decimal(38,0), load_number bigint, load string"


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def latest_loads(entries: DataFrame) -> DataFrame:
    """Each release's latest ledger row."""
    return (entries.groupBy("release_id").agg(F.max_by(F.struct("*"), "load_number").alias("_row"))
            .select("_row.*"))


def release_contents(lines: DataFrame) -> DataFrame:
    """(release_id, n_lines, content) of raw lines, whatever their order."""
    line = F.xxhash64(*(F.col(f"`{c}`") for c in lines.columns)).cast("decimal(38,0)")
    return lines.groupBy("release_id").agg(F.count(F.lit(1)).alias("n_lines"), F.sum(line).cast("decimal(38,0)").alias("content"))


def changed_releases(contents: DataFrame, recorded: DataFrame) -> DataFrame:
    """The rows of ``contents`` that differ from the ledger.

    A call must bring all lines of each release it names: fewer lines than
    recorded are an error, since loading them would drop the others.
    """
    known = recorded.select("release_id", F.col("n_lines").alias("_n"), F.col("content").alias("_content"))
    both = contents.join(known, "release_id", "left")
    short = [r.release_id for r in both.where("n_lines < _n").select("release_id").limit(5).collect()]
    if short:
        raise ValueError(f"releases {short} have fewer lines than were loaded before; pass all lines of a release")
    same = F.col("n_lines").eqNullSafe(F.col("_n")) & F.col("content").eqNullSafe(F.col("_content"))
    return both.where(~same).drop("_n", "_content")


def next_load(entries: DataFrame) -> tuple[int, str]:
    """Number and token of a new load."""
    return (entries.agg(F.max("load_number")).first()[0] or 0) + 1, uuid.uuid4().hex
