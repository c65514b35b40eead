"""Preparing a corpus for training: one stage after another, from documents to the mix.

Each stage takes the documents that the one before it kept and returns those
that go on, with the columns of ``documents``.  The last one repeats documents
as often as the mix takes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm import contamination, jaccard, language, mixing, secrets
from roomledger.settings import stored
from roomledger.sources.tables import read_table


def _beside(docs: DataFrame, stage: Callable[[DataFrame], DataFrame], *names: str) -> DataFrame:
    """``stage(docs)``, while columns of ``docs`` that are named like the stage's own wait under other names."""
    waiting = {c: f"_own_{c}" for c in docs.columns if c.lower() in names}
    return stage(docs.withColumnsRenamed(waiting)).withColumnsRenamed({other: c for c, other in waiting.items()})


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus names; those without text or letters go."""
    keys = language.vocabulary()
    languages = language.learn_languages(docs, keys)
    found = language.identified(spark, "text", keys, languages)["language"]
    return _beside(docs, lambda d: d.withColumn("_language", found).where(F.col("_language") != language.UNKNOWN).drop("_language"), "_language")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that of smallest id, and of its rows the first in order."""
    groups = jaccard.near_duplicates(docs.select("doc_id", "text"), length=5, percent=80)
    kept = groups.where((F.col("doc_id") == F.col("component_id")) | F.col("doc_id").isNull()).select("doc_id").distinct()
    firsts = docs.join(kept, "doc_id", "left_semi")
    repeated = firsts.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    several = firsts.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct("text", *(c for c in docs.columns if c not in ("doc_id", "text")))).alias("row"))
    nameless = docs.where("doc_id is null")
    return firsts.join(repeated, "doc_id", "left_anti").unionByName(several.select("doc_id", "row.*")).unionByName(nameless).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _beside(docs, lambda d: contamination.find_passages(d, benchmark).where(F.size("passages.hits") == 0).drop("passages"), "passages")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each credential in their texts replaced by its kind."""

    def mask(d: DataFrame) -> DataFrame:
        found = d.withColumn("_secrets", secrets.find_secrets("text"))
        return found.withColumn("text", secrets.masked(F.col("text"), F.col("_secrets"))).drop("_secrets")

    clean = _beside(docs, mask, "_secrets")
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, numbered by ``copy``, or ``_copy`` where documents have that column."""
    number = "copy"
    while number in (c.lower() for c in docs.columns):
        number = "_" + number

    def take(d: DataFrame) -> DataFrame:
        taken = mixing.mix_sources(d).where("copies > 0")
        return taken.withColumn(number, F.explode(F.sequence(F.lit(1), "copies"))).select(*d.columns, number)

    return _beside(docs, take, "size", "source_size", "target", "copies", "_mix_source")


STAGES = [
    ("language", in_known_language),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmarks),
    ("secrets", without_secrets),
    ("source mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each result written to shared storage and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
