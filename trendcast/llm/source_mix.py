"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated as often as
allowed. A document's virtual finish time is the running word count of its
queue divided by the source's target. All queues are merged by finish time and
cut where the total budget is reached, so each source is served its target to
within about a document.

Running sums never gather a source in one task: the shuffled order is cut into
buckets, bucket totals are summed first, then each bucket by itself. The cut
ends up as one position per source and repeat, a table with a row per source,
so documents themselves are neither sorted nor shuffled.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendcast.sources.checkpoints import written

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
REPEATS = 2
#: Documents per bucket of a running sum, and slots for merging the queues by finish time.
BUCKET_ROWS = 2_000
SLOTS = 65_536
SEED = 17


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET,
                   repeats: int = REPEATS) -> DataFrame:
    """(site, n_docs, source_size, target) from (site, size): shares of ``budget`` times all words.

    Sources in code point order, NULL last, have the ``weights`` in turn. No
    target exceeds ``repeats`` times its source; what is cut off goes to the
    others by weight. The table has a row per source, so it is ordered in one
    task.
    """
    sources = sizes.groupBy("site").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("site"))) - 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    most = repeats * F.col("source_size")
    by_ratio = Window.orderBy(most / F.col("weight"), F.asc_nulls_last("site"))
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    # The words a weight of 1 earns, if the sources before this one are full and this one is not; the
    # largest such value is the level at which the shares add up.
    level = ((budget * F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0)))
             / F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)))
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("site", "n_docs", "source_size", F.least(most.cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _finish_times(sizes: DataFrame, sources: DataFrame, repeats: int) -> DataFrame:
    """(site, place, size, finish array): when each document ends, once per repeat."""
    sized = (sizes.join(sources.withColumnRenamed("site", "_site"), F.col("site").eqNullSafe(F.col("_site")))
             .filter("size > 0 and target > 0")
             .withColumn("bucket", F.floor((F.col("place") / 2.0 ** 64 + 0.5) * F.ceil(F.col("n_docs") / BUCKET_ROWS))))
    earlier = Window.partitionBy("site").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sized.groupBy("site", "bucket").agg(F.sum("size").alias("words"))
               .select(F.col("site").alias("_site"), F.col("bucket").alias("_bucket"),
                       F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset")))
    within = Window.partitionBy("site", "bucket").orderBy("place")  # equal places end together
    served = (sized.drop("_site").withColumn("within", F.sum("size").over(within))
              .join(offsets, F.col("site").eqNullSafe(F.col("_site")) & (F.col("bucket") == F.col("_bucket"))))
    ends = [(F.col("offset") + F.col("within") + F.lit(r) * F.col("source_size")) / F.col("target") for r in range(repeats)]
    return served.select("site", "place", "size", "target", F.array(*ends).alias("finish"))


def _closing_time(served: DataFrame, budget_words: float, repeats: int) -> float:
    """The finish time at which the merged queues have delivered the budget."""
    merged = served.select("size", F.explode("finish").alias("finish")).withColumn(
        "slot", F.floor(F.col("finish") * SLOTS / repeats))
    ordered = Window.orderBy("slot")
    slots = merged.groupBy("slot").agg(F.sum("size").alias("words")).withColumn("total", F.sum("words").over(ordered))
    slot = slots.filter(F.col("total") >= budget_words).orderBy("slot").first()
    if slot is None:
        return float("inf")
    rest = merged.filter(F.col("slot") == slot.slot).groupBy("finish").agg(F.sum("size").alias("words"))
    total = F.sum("words").over(Window.orderBy("finish")) + (slot.total - slot.words)
    return rest.withColumn("total", total).filter(F.col("total") >= budget_words).agg(F.min("finish")).first()[0]


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, repeats: int = REPEATS) -> DataFrame:
    """(row, size, source_size, target, copies): how often the mix takes each document.

    The size of a document is its number of words; texts that are NULL or have
    no word have size 0 and are taken no time. Documents are taken whole. The
    shuffle is a hash of id and text, so reruns agree and repeated rows are
    taken alike. An empty table gives an empty result.
    """
    place = F.xxhash64(F.lit(SEED), F.col(f"`{id_column}`"), F.col(f"`{text_column}`"))
    sizes = written(docs.select(F.col(f"`{source_column}`").alias("site"), place.alias("place"),
                                word_count(f"`{text_column}`").alias("size")))
    sources = written(source_targets(sizes, weights, budget, repeats))
    served = written(_finish_times(sizes, sources, repeats))
    close = _closing_time(served, budget * (sizes.agg(F.sum("size")).first()[0] or 0) * (1 - 1e-12), repeats)
    half = F.col("size") / F.col("target") / 2  # a document in service at the close is taken if half of it is served
    last = served.groupBy("site").agg(F.array(*(
        F.max(F.when(F.col("finish")[r] - half <= close, F.col("place"))) for r in range(repeats))).alias("last"))
    plan = written(sources.join(last.withColumnRenamed("site", "_s"), F.col("site").eqNullSafe(F.col("_s")), "left")
                   .select(F.col("site").alias("_site"), "source_size", "target", "last"))
    rows = docs.select(F.struct("*").alias("row"), F.col(f"`{source_column}`").alias("site"), place.alias("place"),
                       word_count(f"`{text_column}`").alias("size"))
    copies = F.expr("size(filter(last, x -> place <= x))")
    return (rows.join(plan, F.col("site").eqNullSafe(F.col("_site")))
            .select("row", "size", "source_size", "target",
                    F.when((F.col("size") > 0) & F.col("last").isNotNull(), copies).otherwise(0).cast("long").alias("copies")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words the mix takes of it."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "source", "text")
    return mix_sources(docs).select("row.doc_id", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"))
