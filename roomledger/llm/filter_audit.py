"""How text filters interact: what each removes in every order, and what only it would remove.

Whether a text repeats that of a smaller id is found with compressed tries.  An
edge of such a trie holds a run of bytes, and the node where a text ends holds
the smallest id of that text:

1. Every task inserts its texts into a trie of its own.  Only one row of each
   text stays open; the others repeat a smaller id of the same task.
2. Open rows are dealt out by ranges of text.  Ranges begin at prefixes that are
   as long as it takes to divide the texts evenly.
3. One trie for each range settles the open rows.

A document's failed filters are bits of one number.  The documents of a part are
counted by that number, and all orders are worked out from these counts.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.text import text_bytes
from roomledger.settings import discard, stored
from roomledger.sources.tables import read_table

#: Filters by the letters of their bits; the last one is the repeated text.
FILTERS = "ABCDE"
REPEATED = 1 << 4
LEAST_WORDS = 200
#: Least distinct words and most capital letters, in hundredths of words and of characters.
DISTINCT_PERCENT = 50
CAPITAL_PERCENT = 2
_CAPITALS = bytes(range(0x41, 0x5B))
_SYMBOLS = b"#$%&*|"
_CONTINUED = bytes(range(0x80, 0xC0))

#: Ranges of text for each partition, and sampled texts for each range.
RANGES = 4
SAMPLED = 32
#: Bytes of text that a task holds in its first trie, about.
TOGETHER = 1 << 25


def failed_filters(text: bytes) -> int:
    """Bits of the filters that a text fails by itself: too short, repetitive, capitals, symbols."""
    words = text.split()
    points = len(text.translate(None, _CONTINUED))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    fails = (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < DISTINCT_PERCENT * len(words),
        100 * capitals > CAPITAL_PERCENT * points,
        len(text.translate(None, _SYMBOLS)) < len(text),
    )
    return sum(1 << k for k, fail in enumerate(fails) if fail)


class _Node:
    __slots__ = ("edges", "least")

    def __init__(self) -> None:
        self.edges: dict[int, tuple[bytes, _Node]] = {}
        self.least: int | None = None

    def repeated(self, doc_id: int | None) -> bool:
        """Whether a smaller id has the text that ends here; a row without an id comes after all others."""
        return self.least is not None and (doc_id is None or doc_id > self.least)


class TextTrie:
    """Whole texts by their common beginnings."""

    def __init__(self) -> None:
        self.root = _Node()

    def insert(self, text: bytes, doc_id: int | None) -> _Node:
        """The node where ``text`` ends, which now knows of ``doc_id``."""
        node, at = self.root, 0
        while at < len(text):
            run, below = node.edges.get(text[at], (b"", node))
            if not run:
                below = _Node()
                node.edges[text[at]] = text[at:], below
                at = len(text)
            elif text.startswith(run, at):
                at += len(run)
            else:
                # The run divides where the texts part.
                same = bisect.bisect_left(range(1, min(len(run), len(text) - at) + 1), True, key=lambda n: not text.startswith(run[:n], at))
                fork = _Node()
                node.edges[text[at]] = run[:same], fork
                fork.edges[run[same]] = run[same:], below
                below, at = fork, at + same
            node = below
        if doc_id is not None:
            node.least = doc_id if node.least is None else min(node.least, doc_id)
        return node


def range_starts(documents: DataFrame, ranges: int, sampled: int = SAMPLED) -> list[bytes]:
    """Prefixes that cut the texts of ``documents`` into about ``ranges`` equal ranges.

    They come from a sample of ``ranges * sampled`` rows.  A prefix that more
    different texts share than fit in a range is told apart further on.  The
    choice affects how evenly work is dealt out, never what is found.
    """
    share = ranges * sampled / max(documents.count(), 1)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    texts = stored(documents.where("text is not null").where(draw < share).select("text").distinct(), "sampled-texts")
    counted, open_, length = {}, texts, 16
    while True:
        prefixes = {r.prefix: r.n for r in open_.groupBy(F.left("text", F.lit(length)).alias("prefix")).agg(F.count("*").alias("n")).collect()}
        crowded = {p for p, n in prefixes.items() if n > sampled and len(p) == length}
        counted |= {p.encode(): n for p, n in prefixes.items() if p not in crowded}
        if not crowded:
            break
        open_ = open_.join(F.broadcast(documents.sparkSession.createDataFrame([(p,) for p in crowded], "prefix string")), F.left("text", F.lit(length)) == F.col("prefix")).select("text")
        length *= 4
    discard(texts)
    ordered = sorted(counted)
    filled = np.cumsum([counted[p] for p in ordered]) // max(1, -(-sum(counted.values()) // ranges)) if ordered else np.zeros(0)
    return [ordered[i] for i in range(1, len(ordered)) if filled[i] > filled[i - 1]]


def mark_failures(documents: DataFrame, fails: Callable[[bytes], int] = failed_filters, repeated: int = REPEATED) -> DataFrame:
    """``(doc_id, part, failed)`` for every row of ``documents (doc_id, part, text)``.

    ``failed`` has the bits that ``fails`` gives for the text, and ``repeated``
    where a smaller id has the same text.  A null text counts as empty.  Rows
    that share an id don't repeat each other.  A row without an id repeats any
    row that has one, and no row repeats it.
    """
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "part", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    starts = range_starts(texts, RANGES * partitions)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) >= TOGETHER:
                yield pa.Table.from_batches(held)
                held = []
        if held:
            yield pa.Table.from_batches(held)

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt = 0
        for rows in chunks(batches):
            trie, failed, ends = TextTrie(), [], []
            ids, known = rows["doc_id"].to_pylist(), [raw.tobytes() for part in rows["text"].chunks for raw in text_bytes(part)]
            for doc_id, text in zip(ids, known, strict=True):
                failed.append(fails(text))
                ends.append(trie.insert(text, doc_id))
            settled = [end.repeated(doc_id) for end, doc_id in zip(ends, ids, strict=True)]
            places = []
            for text, done in zip(known, settled, strict=True):
                dealt += 1
                places.append(dealt % (RANGES * partitions) if done else bisect.bisect_right(starts, text))
            found = pa.table(
                {"doc_id": rows["doc_id"], "part": rows["part"], "failed": pa.array([f | repeated * s for f, s in zip(failed, settled, strict=True)], pa.int32()),
                 "range": pa.array(places, pa.int32()), "text": pa.array([None if s else t for t, s in zip(known, settled, strict=True)], pa.binary())}
            )
            yield from found.to_batches(max_chunksize=1024)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, current, held = TextTrie(), None, []

        def settled() -> pa.RecordBatch:
            failed = [f | repeated * (end is not None and end.repeated(i)) for i, _, f, end in held]
            return pa.RecordBatch.from_pydict(
                {"doc_id": pa.array([h[0] for h in held], pa.int64()), "part": pa.array([h[1] for h in held], pa.string()), "failed": pa.array(failed, pa.int32())}
            )

        for batch in batches:
            columns = [batch[name].to_pylist() for name in ("doc_id", "part", "failed", "range", "text")]
            for doc_id, part, failed, place, text in zip(*columns, strict=True):
                if place != current:
                    if held:
                        yield settled()
                    trie, current, held = TextTrie(), place, []
                held.append((doc_id, part, failed, None if text is None else trie.insert(text, doc_id)))
        if held:
            yield settled()

    open_ = texts.mapInArrow(own, "doc_id long, part string, failed int, range int, text binary")
    dealt = open_.repartitionById(partitions, F.expr(f"range div {RANGES}").cast("int")).sortWithinPartitions("range")
    return dealt.mapInArrow(across, "doc_id long, part string, failed int")


def filter_orders(names: str) -> list[tuple[str, int, int, int]]:
    """Each step of each order: the order, the step from 1, the bits of the filters before it and its own bit."""
    bits = {name: 1 << k for k, name in enumerate(names)}
    return [("".join(order), k + 1, sum(bits[x] for x in order[:k]), bits[order[k]]) for order in itertools.permutations(names) for k in range(len(names))]


def interactions(marked: DataFrame, names: str = FILTERS) -> DataFrame:
    """What every filter removes at every place of every order, for each part.

    ``marked`` has a row for each document: ``part``, ``failed`` (a bit for each
    filter), ``good`` and ``toxic``.  Columns: part, filter_order, step, kept,
    removed, redundant (failing, but removed before), unique_fails (failing no
    other filter), good_lost, toxic_lost, and shapley: what the filter removes in
    all orders together.
    """
    counts = marked.groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    orders = math.factorial(len(names))
    masks = 1 << len(names)
    place = F.explode(F.sequence(F.lit(0), F.lit(len(names) * masks - 1)))
    placed = counts.withColumn("place", place).selectExpr(
        "*", f"cast(place % {masks} as int) as before", f"shiftleft(1, cast(place div {masks} as int)) as own"
    ).where("before & own = 0")

    def total(condition: str, of: str = "n") -> str:
        return f"sum(if({condition}, {of}, 0L))"

    fresh = "failed & before = 0 and failed & own <> 0"
    sums = placed.groupBy("part", "before", "own").agg(
        F.expr(total("failed & (before | own) = 0")).alias("kept"),
        F.expr(total(fresh)).alias("removed"),
        F.expr(total("failed & before <> 0 and failed & own <> 0")).alias("redundant"),
        F.expr(total("failed = own")).alias("unique_fails"),
        F.expr(total(fresh, "good")).alias("good_lost"),
        F.expr(total(fresh, "toxic")).alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in equally many orders.
        F.expr(total("failed & own <> 0", f"n * {orders} div bit_count(failed)")).alias("shapley"),
    )
    steps = marked.sparkSession.createDataFrame(filter_orders(names), "filter_order string, step int, before int, own int")
    return sums.join(F.broadcast(steps), ["before", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five text filters interact in each source, with the good and the toxic documents they cost."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = mark_failures(documents).join(labels, "doc_id", "left")
    return interactions(marked)


#: What ``document_filter_audit`` returns, over the tables ``documents`` and ``labels``.
FILTER_AUDIT_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failing AS (
    SELECT part, t.doc_id, quality = 1 AS good, toxic = 1 AS toxic,
           [len(words) < 200,
            100 * len(list_distinct(words)) < 50 * len(words),
            100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text),
            regexp_matches(text, '[#$%&*|]'),
            doc_id > min(doc_id) OVER (PARTITION BY text)] AS fails
    FROM texts t LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(range(1, 6)) AS i
), orders AS (
    SELECT [a.i, b.i, c.i, d.i, e.i] AS places
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.i, b.i, c.i, d.i, e.i])) = 5
), kinds AS (
    SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
    FROM failing GROUP BY ALL
), steps AS (
    SELECT part, places, step, places[step] AS own, n, good, toxic, fails,
           fails[places[step]] AS fails_own,
           len(list_filter(places[1:step - 1], lambda p: fails[p])) > 0 AS gone,
           len(list_filter(fails, lambda f: f)) = 1 AS only_one
    FROM kinds, orders, (SELECT unnest(range(1, 6)) AS step)
), told AS (
    SELECT part, places, step, own,
           sum(n) FILTER (NOT gone AND NOT fails_own) AS kept,
           sum(n) FILTER (NOT gone AND fails_own) AS removed,
           sum(n) FILTER (gone AND fails_own) AS redundant,
           sum(n) FILTER (fails_own AND only_one) AS unique_fails,
           sum(good) FILTER (NOT gone AND fails_own) AS good_lost,
           sum(toxic) FILTER (NOT gone AND fails_own) AS toxic_lost
    FROM steps GROUP BY ALL
)
SELECT part, array_to_string(list_transform(places, lambda p: chr(CAST(64 + p AS INTEGER))), '') AS filter_order,
       CAST(step AS INTEGER) AS step, CAST(coalesce(kept, 0) AS BIGINT) AS kept, CAST(coalesce(removed, 0) AS BIGINT) AS removed,
       CAST(coalesce(redundant, 0) AS BIGINT) AS redundant, CAST(coalesce(unique_fails, 0) AS BIGINT) AS unique_fails,
       CAST(coalesce(good_lost, 0) AS BIGINT) AS good_lost, CAST(coalesce(toxic_lost, 0) AS BIGINT) AS toxic_lost,
       CAST(sum(coalesce(removed, 0)) OVER (PARTITION BY part, own) AS BIGINT) AS shapley
FROM told
"""
