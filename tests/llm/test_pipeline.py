"""The corpus pipeline over small tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from roomledger.sources.tables import read_table


def test_each_stage_keeps_the_columns_of_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").limit(60)
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns
    assert 0 < docs.count() <= 60


def test_stages_keep_columns_named_like_their_own(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").limit(40)
    own = ["_language", "passages", "_secrets", "size", "source_size", "target", "copies", "copy"]
    for name in own:
        docs = docs.withColumn(name, F.lit(name))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        if name != "near copies":
            docs = stage(spark, docs, small_dir)
            assert docs.columns[: len(columns)] == columns
    assert docs.columns == [*columns, "_copy"]
    rows = docs.select(*own, "_copy").distinct().collect()
    assert rows and all(tuple(r)[:-1] == tuple(own) and r._copy >= 1 for r in rows)
