"""Mixing the sources of a corpus to target weights, by repeating and thinning documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.text import word_count
from roomledger.settings import stored
from roomledger.sources.tables import read_table

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: A document is used at most this many times.
MOST_COPIES = 3


def _numbered(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Sources with the weight of their place in code-point order, null last."""
    ordered = sources.orderBy(F.col("source").asc_nulls_last())
    rows = ordered.rdd.zipWithIndex().map(lambda x: (x[0]["source"], x[0]["source_size"], float(weights[x[1] % len(weights)])))
    return sources.sparkSession.createDataFrame(rows, "source string, source_size long, weight double")


def source_targets(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``(source, source_size, target)`` in words for ``documents (source, size)``.

    All words are shared out by weight.  A target stops at ``most`` times the
    source's size, and what is over goes to the other sources by weight, until
    no target is above its limit.  Only sums of the source table reach the driver.
    """
    sources = stored(_numbered(documents.groupBy("source").agg(F.sum("size").alias("source_size")), weights), "sources")
    limit = F.col("source_size") * most
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, F.lit(False)
    while True:
        spare, weight = sources.agg(
            F.sum(F.when(full, limit).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        share_now = (total - (spare or 0)) / weight if weight else share
        if share_now <= share:
            break
        share = share_now
        full = F.col("weight") * share > limit
    return sources.select("source", "source_size", F.least(limit.cast("double"), F.col("weight") * share).alias("target"))


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 7
) -> DataFrame:
    """``documents`` with ``size``, ``source_size``, ``target`` and ``copies``: how often the mix takes each one.

    A source's rate is its target over its size.  Each document is taken
    floor(rate) times, and once more with a probability of the remaining
    fraction, drawn from a hash of its id and text, so reruns agree and equal
    rows are treated alike.  A null text has size 0; rows without a source are a
    source of their own.  Input columns named like the new ones are replaced.
    """
    kept = [c for c in documents.columns if c not in ("size", "source_size", "target", "copies")]
    sized = documents.select(*kept, word_count("text").alias("size"))
    targets = source_targets(sized.select("source", "size"), weights, most).withColumnRenamed("source", "_mix_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 40)) / float(1 << 40)
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return (
        sized.join(targets, F.col("source").eqNullSafe(F.col("_mix_source")))
        .select(*kept, "size", "source_size", "target", copies.cast("int").alias("copies"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
