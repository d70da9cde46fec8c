"""Cleaning: typed rows inside the history window, and the quarantine.

A line is kept when its year reads as a number inside the history window and
its rate reads as a number (finite unless ``finite_only`` is off). Every other
line is quarantined with the first reason it fails. Both outputs come from one
labelling expression, so together they always account for every input line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendcast.functions.parsing import as_measure, as_period, finite_value, is_finite

BAD_YEAR = "bad_year"
OUT_OF_WINDOW = "out_of_window"
MISSING_VALUE = "missing_value"
NOT_FINITE = "not_finite"
REASONS = (BAD_YEAR, OUT_OF_WINDOW, MISSING_VALUE, NOT_FINITE)

REJECT_COLUMNS = ("release_id", "published_at", "location_id", "location_abbr")


@dataclass(frozen=True)
class CleaningRules:
    """Column names and the history window used to clean observation lines."""

    period: str = "year"
    value: str = "data_value"
    history_start: int | None = 2010
    history_end: int | None = 2020
    finite_only: bool = True

    def in_window(self, period: Column, single_reference: bool = True) -> Column:
        """True when the period lies in the window; an open end admits all.

        With ``single_reference`` a closed window is tested as a distance from
        its middle, so a parsed period expression is evaluated once. A bare
        period column is better tested as a plain range, which the scan can
        push down and use to prune partitions.
        """
        lo, hi = self.history_start, self.history_end
        if lo is not None and hi is not None:
            if not single_reference:
                return period.between(lo, hi)
            return F.abs(period - F.lit((lo + hi) / 2.0)) <= F.lit((hi - lo) / 2.0)
        if lo is not None:
            return period >= lo
        if hi is not None:
            return period <= hi
        return period.isNotNull()


DEFAULT_RULES = CleaningRules()


def typed_columns(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> tuple[Column, Column]:
    """The period (int) and measure (double) of each line, read leniently."""
    types = {f.name: f.dataType for f in df.schema.fields}
    period = as_period(types[rules.period], F.col(rules.period))
    value = as_measure(types[rules.value], F.col(rules.value))
    return period, value


def rejection_reason(period: Column, value: Column, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """The first reason a line fails cleaning, or NULL when it is kept."""
    reason = (
        F.when(period.isNull(), F.lit(BAD_YEAR))
        .when(~rules.in_window(period), F.lit(OUT_OF_WINDOW))
        .when(value.isNull(), F.lit(MISSING_VALUE))
    )
    if rules.finite_only:
        reason = reason.when(~is_finite(value), F.lit(NOT_FINITE))
    return reason


def clean(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Keep lines with a usable period and measure inside the history window.

    The period and measure columns are replaced by their typed readings in
    place; every other column passes through unchanged. Repeated lines and
    revisions all stay.
    """
    period, value = typed_columns(df, rules)
    # Raw NULL tests are implied by the parsed ones; stating them lets the
    # scan skip row groups whose raw period or measure is all NULL.
    raw_present = F.col(rules.period).isNotNull() & F.col(rules.value).isNotNull()
    typed = df.where(raw_present).withColumns({rules.period: period, rules.value: value})
    p = F.col(rules.period)
    v = F.col(rules.value)
    parsed = not isinstance(df.schema[rules.period].dataType, T.IntegerType)
    keep = rules.in_window(p, single_reference=parsed) & (finite_value(v) if rules.finite_only else v.isNotNull())
    return typed.where(keep)


def label(df: DataFrame, rules: CleaningRules = DEFAULT_RULES,
          reason: str = "reason", period_out: str = "_period", value_out: str = "_value") -> DataFrame:
    """Add the typed period, typed measure and rejection reason to each raw line."""
    period, value = typed_columns(df, rules)
    return df.withColumns({period_out: period, value_out: value}).withColumn(
        reason, rejection_reason(F.col(period_out), F.col(value_out), rules)
    )


def rejected(df: DataFrame, rules: CleaningRules = DEFAULT_RULES,
             carry: tuple[str, ...] = REJECT_COLUMNS) -> DataFrame:
    """Every line that cleaning drops, with its raw period and measure text."""
    period, value = typed_columns(df, rules)
    reason = rejection_reason(period, value, rules)
    return (
        df.select(*carry, rules.period, rules.value, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def clean_from_labelled(labelled: DataFrame, columns: list[str], rules: CleaningRules = DEFAULT_RULES,
                        reason: str = "reason", period_out: str = "_period",
                        value_out: str = "_value") -> DataFrame:
    """The kept lines of a labelled frame, in the shape :func:`clean` returns."""
    out = []
    for c in columns:
        if c == rules.period:
            out.append(F.col(period_out).alias(c))
        elif c == rules.value:
            out.append(F.col(value_out).alias(c))
        else:
            out.append(F.col(c))
    return labelled.where(F.col(reason).isNull()).select(*out)


def rejected_from_labelled(labelled: DataFrame, rules: CleaningRules = DEFAULT_RULES,
                           carry: tuple[str, ...] = REJECT_COLUMNS, reason: str = "reason") -> DataFrame:
    """The quarantined lines of a labelled frame, in the shape :func:`rejected` returns."""
    return labelled.where(F.col(reason).isNotNull()).select(
        *carry, rules.period, rules.value, F.col(reason).alias("reason")
    )
