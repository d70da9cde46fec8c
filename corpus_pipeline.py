"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; it is written
as Parquet in the shared checkpoint folder and read back for the next stage, so
a lost executor or a restart costs one stage at most. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.llm.byte_bpe import encoding_digests
from trendcast.llm.line_dedup import drop_boilerplate
from trendcast.llm.near_duplicates import drop_near_duplicates
from trendcast.llm.source_mix import mix_sources
from trendcast.llm.toxicity import drop_toxic
from trendcast.sources.checkpoints import written


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    return drop_toxic(docs, spark.read.parquet(os.path.join(data_dir, "labels.parquet")))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many sources repeat; ``n_chars`` follows the text."""
    cut = drop_boilerplate(docs)
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("n_removed") > 0, F.char_length("text"))
               .otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)}
    return cut.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    taken = mix_sources(docs).filter("copies > 0")
    return (taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
            .select("row.*"))


def encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token counts and digests of the encoded documents."""
    return encoding_digests(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", toxicity),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
