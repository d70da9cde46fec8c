"""Removal of boilerplate lines that many sites carry, in DataFrame functions only.

A HyperLogLog sketch per line counts the sites it appears on; sketches merge
in the aggregation, whatever the number of repetitions. Where the estimate is
too close to the threshold to be trusted, the sites are counted exactly.

A text that was copied as a whole also puts its lines on many sites. Such lines
are told from boilerplate by where they stand: mostly in copies of whole texts.
A short page made only of lines that many different texts carry is no such copy:
it is boilerplate without anything else.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.sources.checkpoints import written

MIN_SITES = 5
#: Log2 of the sketch size; estimates are within 10 % or so (three standard errors).
SKETCH_BITS = 10
DOUBT = 0.25
#: A line belongs to a copied text, not to boilerplate, where at least this share of its places is in whole copies.
COPIED = 0.5
#: A text of this many characters is more than a header and a footer.
LONG = 300
_BLANKS = " \t\n\v\f\r"


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(line, check) hashes of the lines in ``lines`` (line, check, site) found on ``min_sites`` sites or more."""
    spread = lines.groupBy("line", "check").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
    spread = written(spread.filter(F.col("sites") >= min_sites * (1 - DOUBT)))
    sure = F.col("sites") > min_sites * (1 + DOUBT)
    exact = (lines.join(spread.filter(~sure), ["line", "check"], "left_semi").select("line", "check", "site").distinct()
             .groupBy("line", "check").agg(F.count("*").alias("sites")).filter(F.col("sites") >= min_sites))
    return spread.filter(sure).select("line", "check").union(exact.select("line", "check"))


def _whole_copies(hits: DataFrame, min_sites: int) -> DataFrame:
    """The bodies in ``hits`` that were copied as a whole.

    They stand on ``min_sites`` sites or more, and are long or have a line that
    fewer than ``min_sites`` different texts carry.
    """
    often = written(hits.select("body", "long", "site").distinct().groupBy("body", "long").agg(F.count("*").alias("sites"))
                    .filter(F.col("sites") >= min_sites).select("body", "long"))
    short = hits.join(often.filter("not long"), ["body", "long"], "left_semi").select("body", "line", "check").distinct()
    carried = (hits.join(short, ["line", "check"], "left_semi").select("line", "check", "body").distinct()
               .groupBy("line", "check").agg(F.count("*").alias("texts")).filter(F.col("texts") < min_sites))
    own = short.join(carried, ["line", "check"], "left_semi").select("body").distinct()
    return often.filter("long").select("body").union(own)


def _cut_places(hits: DataFrame, min_sites: int) -> DataFrame:
    """The rows of ``hits`` (body, long, site, line, check, ...) to cut: those neither in a whole copy nor of a copied text."""
    copies = written(_whole_copies(hits, min_sites).withColumn("copy", F.lit(1)))
    placed = hits.join(copies, "body", "left").withColumn("copy", F.coalesce("copy", F.lit(0)))
    copied = written(placed.groupBy("line", "check").agg(F.avg("copy").alias("share")).filter(F.col("share") >= COPIED))
    return placed.filter("copy = 0").join(copied, ["line", "check"], "left_anti")


def _site(column: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def drop_boilerplate(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     site_column: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text_column``, and the number of cut lines.

    Returns (row, text, n_removed): the input row, its new text and the count.
    Lines end at a line feed and are compared without blanks at their ends;
    lines without a word are never removed. A NULL site counts as a site of its
    own. A text that stands as a whole on ``min_sites`` sites or more is a copy
    and is left whole, unless it is short and made only of lines that as many
    different texts carry; its lines also stay in changed copies, unless they
    are found mostly elsewhere. Every other text loses all its boilerplate, however
    little is left. NULL stays NULL. Repeated rows are treated alike and all
    stay.
    """
    text = F.col(f"`{text_column}`").cast("string")
    keys = [F.xxhash64(f"`{id_column}`").alias("id_key"), F.xxhash64(text).alias("text_key")]
    # Whatever needs the whole text is computed before the lines are laid out, once a text.
    words = F.transform(F.split(text, "\n"), lambda x: F.trim(x, F.lit(_BLANKS)))
    whole = (docs.select(*keys, _site(f"`{site_column}`").alias("site"), words.alias("all"))
             .withColumn("filled", F.filter("all", lambda x: x != ""))
             .withColumns({"body": F.xxhash64("filled"), "long": F.char_length(F.array_join("filled", "")) >= LONG}))
    lines = (whole.select("id_key", "text_key", "site", "body", "long", F.posexplode("all").alias("at", "words")).filter("words <> ''")
             .select("id_key", "text_key", "site", "body", "long", "at", F.xxhash64("words").alias("line"), F.hash("words").alias("check")))
    found = written(boilerplate_lines(lines, min_sites))
    hits = written(lines.join(found, ["line", "check"], "left_semi"))
    cuts = written(_cut_places(hits, min_sites).groupBy("id_key", "text_key").agg(F.collect_set("at").alias("cut")))
    rows = docs.select(F.struct("*").alias("row"), *keys, text.alias("text"))
    kept = F.expr("array_join(filter(split(text, '\n'), (x, i) -> not array_contains(cut, i)), '\n')")
    return rows.join(cuts, ["id_key", "text_key"], "left").select(
        "row", F.when(F.col("cut").isNotNull(), kept).otherwise(F.col("text")).alias("text"),
        F.when(F.col("cut").isNotNull(), F.size("cut")).otherwise(0).cast("long").alias("n_removed"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text after line dedup and the number of removed lines."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "source", "text")
    return drop_boilerplate(docs).select("row.doc_id", "row.source", "text", "n_removed")
