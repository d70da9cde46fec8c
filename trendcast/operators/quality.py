"""Per-release line accounting: kept lines and rejected lines by reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendcast.operators.cleaning import (
    BAD_YEAR,
    DEFAULT_RULES,
    MISSING_VALUE,
    NOT_FINITE,
    OUT_OF_WINDOW,
    CleaningRules,
    rejection_reason,
    typed_columns,
)

COUNT_COLUMNS = ("n_lines", "n_clean", "n_bad_year", "n_out_of_window", "n_missing_value", "n_not_finite")


def reason_counts(df: DataFrame, keys: list[str], rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Line counts per group: all, kept, and rejected by each reason."""
    period, value = typed_columns(df, rules)
    reason = rejection_reason(period, value, rules)
    labelled = df.select(*keys, reason.alias("_reason"))
    r = F.col("_reason")
    return labelled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(r.isNull()).alias("n_clean"),
        F.count_if(r == BAD_YEAR).alias("n_bad_year"),
        F.count_if(r == OUT_OF_WINDOW).alias("n_out_of_window"),
        F.count_if(r == MISSING_VALUE).alias("n_missing_value"),
        F.count_if(r == NOT_FINITE).alias("n_not_finite"),
    )


def release_quality(observations: DataFrame, releases: DataFrame,
                    rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """One row per release, lines counted by outcome; releases without lines get zeros.

    Lines are counted per release before the join, so the join sees one row
    per release on each side.
    """
    counts = reason_counts(observations, ["release_id"], rules)
    joined = releases.select("release_id", "published_at").join(counts, "release_id", "left")
    return joined.select(
        "release_id",
        "published_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS],
    )
