"""Lenient reading of years and rates sent as text."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from trendcast.functions.parsing import is_finite, parse_period, parse_rate

YEARS = {
    "2014": 2014, "2015.0": 2015, " 2014": 2014, "2014 ": 2014, "2015.7": 2015, "\t2016\n": 2016,
    "2010 - 2019": None, "2008-2012": None, "unknown": None, "": None, " ": None, None: None,
    "1e3": 1000, "0x7DE": None, "2014d": None,
}

RATES = {
    "412.3": 412.3, " 312.4 ": 312.4, "-1": -1.0, "0": 0.0, "NA": None, "~": None, "n/a": None,
    "1,204.5": None, "": None, " ": None, None: None, "1d": None, "0x1p3": None,
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_period_reading(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(k,) for k in YEARS], "s string")
        got = {r["s"]: r["y"] for r in df.select("s", parse_period("s").alias("y")).collect()}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got == YEARS


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rate_reading(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        texts = list(RATES) + ["NaN", "Infinity", "-Infinity"]
        df = spark.createDataFrame([(k,) for k in texts], "s string")
        got = {r["s"]: r["v"] for r in df.select("s", parse_rate("s").alias("v")).collect()}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    for k, v in RATES.items():
        assert got[k] == v, k
    assert math.isnan(got["NaN"])
    assert got["Infinity"] == math.inf and got["-Infinity"] == -math.inf


def test_finite(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("inf"),), (None,)], "v double")
    got = [r[0] for r in df.select(is_finite(F.col("v"))).collect()]
    assert got == [True, False, False, None]


_PLAIN = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*")
_SPECIAL = re.compile(r"\s*[+-]?(nan|inf|infinity)\s*", re.IGNORECASE)


def _python_period(s):
    if s is None or not _PLAIN.fullmatch(s):
        return None
    v = float(s)
    if math.isinf(v) or math.isnan(v):
        return None
    t = math.trunc(v)
    return t if -(2**31) <= t < 2**31 else None


def _python_rate(s):
    if s is None or not (_PLAIN.fullmatch(s) or _SPECIAL.fullmatch(s)):
        return None
    return float(s)


def test_parsers_follow_the_rule_on_random_text(spark):
    import random

    rnd = random.Random(11)
    alphabet = "0123456789..eE+-  dfxNaInity,~\t"
    # Made-up text, mostly number-like, to probe the edges of the rule.
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 8))) for _ in range(3000)]
    texts += [str(rnd.randint(-10**12, 10**12)) for _ in range(200)]
    texts += [f"{rnd.uniform(-1e4, 1e4):.{rnd.randint(0, 4)}f}" for _ in range(200)]
    texts += ["2147483647", "2147483648", "-2147483649", "1e9", "1e10", "inf", "-Infinity", "nan", "+NaN"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", parse_period("s").alias("y"), parse_rate("s").alias("v")).collect()
    for r in got:
        assert r["y"] == _python_period(r["s"]), repr(r["s"])
        expected = _python_rate(r["s"])
        if expected is None or r["v"] is None:
            assert expected is None and r["v"] is None, repr(r["s"])
        elif math.isnan(expected):
            assert math.isnan(r["v"]), repr(r["s"])
        else:
            assert r["v"] == expected, repr(r["s"])
