"""The audit of text filters against its SQL, and its tries against plain comparisons."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from roomledger.llm import filter_audit

DOCS = "doc_id long, part string, text string, failed int, range int"


def test_audit_matches_its_sql(spark, small_dir):
    found = filter_audit.document_filter_audit(spark, small_dir)
    with duckdb.connect() as db:
        for name in ("documents", "labels"):
            db.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{small_dir}/{name}.parquet')")
        wanted = db.execute(filter_audit.FILTER_AUDIT_SQL).fetchall()
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def test_repeated_texts_are_those_of_a_smaller_id(spark):
    draw = random.Random(4)
    shared = "the same long beginning " * 40
    texts = [None, "", "a", "ab", "abc", "abd", "ä", "äb", "x" * 300_000, "x" * 300_000 + "y"] + [shared + str(i) for i in range(300)]
    rows = [(i, "p", draw.choice(texts), 0, 0) for i in draw.sample(range(5000), 2000)]
    rows += [(9000, "p", "only twice under one id", 0, 0)] * 2 + [(None, "p", "a", 0, 0), (None, None, "nameless", 0, 0), (None, None, "nameless", 0, 0)]
    frame = spark.createDataFrame(rows, DOCS).repartition(7)
    found = filter_audit.mark_failures(frame, fails=lambda text: 0, repeated=1).collect()
    least = {}
    for i, _, text, *_ in rows:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    wanted = [(-1 if i is None else i, int((text or "") in least and (i is None or i > least[text or ""]))) for i, _, text, *_ in rows]
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.failed) for r in found) == sorted(wanted)
    assert filter_audit.mark_failures(spark.createDataFrame([], DOCS)).count() == 0


def test_ranges_tell_crowded_beginnings_apart(spark):
    texts = [("the same beginning of many texts, then " + f"{i:05d}",) for i in range(2000)] + [(f"{i}",) for i in range(100)]
    frame = spark.createDataFrame(texts, "text string").withColumn("doc_id", F.monotonically_increasing_id())
    starts = filter_audit.range_starts(frame, ranges=8, sampled=1000)
    assert starts == sorted(set(starts)) and 4 <= len(starts) <= 8
    sizes = [0] * (len(starts) + 1)
    for (text,) in texts:
        sizes[sum(s <= text.encode() for s in starts)] += 1
    assert max(sizes) < 1000


def test_trie_returns_the_node_of_each_text():
    draw = random.Random(1)
    texts = [bytes(draw.choices(b"ab", k=draw.randrange(9))) for _ in range(400)]
    trie = filter_audit.TextTrie()
    ends = [trie.insert(text, i) for i, text in enumerate(texts)]
    for text in set(texts):
        nodes = {id(end) for end, other in zip(ends, texts, strict=True) if other == text}
        assert len(nodes) == 1 and ends[texts.index(text)].least == texts.index(text)
    assert len({id(end) for end in ends}) == len(set(texts))


@pytest.mark.parametrize(
    ("text", "failed"),
    [("", 1), ("a b " * 200, 2), (" ".join(f"w{i}" for i in range(200)), 0), (" ".join(f"W{i}" for i in range(200)), 4),
     (" ".join(f"w{i}" for i in range(200)) + " #", 8), ("é" * 49 + "A", 1), ("é" * 48 + "A", 5)],
)
def test_filters_at_their_limits(text, failed):
    assert filter_audit.failed_filters(text.encode()) == failed
