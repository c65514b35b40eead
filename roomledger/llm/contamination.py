"""Finding benchmark passages in a corpus.

A benchmark item is cut into windows of consecutive words.  A document that
holds a window must hold every shingle of it, so each window is looked up by its
rarest shingle alone.  The place of that shingle in the window fixes where the
window would start in the document; windows that would not fit there are
dropped, and the rest are compared word by word.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.text import WordHasher, letter_digit_bytes, shingles
from roomledger.settings import stored
from roomledger.sources.tables import read_table

WINDOW = 10
#: Words of the shingles that windows are looked up by.
SHINGLE = 5
#: Items are looked for in passes of at most this many windows, which bounds what each task holds.
WINDOWS_PER_PASS = 500_000

_RESULT = "n_words long, hits array<struct<start:long,end:long>>, items array<long>"


@dataclass
class WindowIndex:
    """Windows in the order of their look-up shingles."""

    keys: np.ndarray  # look-up shingle of each window, ascending
    offsets: np.ndarray  # place of that shingle in the window
    words: np.ndarray  # word hashes, one row a window, zeros after the last word
    lengths: np.ndarray
    items: np.ndarray

    def matches(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the windows that occur in a text, and which windows they are."""
        found, which = [], []
        for size in np.unique(np.minimum(self.lengths, SHINGLE)):
            if size > len(words):
                continue
            have = shingles(words, int(size))
            first = np.searchsorted(self.keys, have, side="left")
            at = np.flatnonzero(self.keys[np.minimum(first, len(self.keys) - 1)] == have)
            last = np.searchsorted(self.keys, have[at], side="right")
            count = last - first[at]
            window = np.repeat(first[at] - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum()) if len(at) else at
            start = np.repeat(at, count) - self.offsets[window]
            fits = (start >= 0) & (start + self.lengths[window] <= len(words))
            found.append(start[fits])
            which.append(window[fits])
        start, window = (np.concatenate(x).astype(np.int64) if x else np.zeros(0, dtype=np.int64) for x in (found, which))
        same = np.ones(len(start), dtype=bool)
        for k in range(self.words.shape[1]):
            inside = k < self.lengths[window]
            same &= ~inside | (words[np.minimum(start + k, len(words) - 1)] == self.words[window, k])
        return start[same], window[same]


def _window_table(benchmark: DataFrame, length: int) -> DataFrame:
    """Distinct windows ``(item_id, words)`` of the benchmark's items."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(letter_digit_bytes())
        for batch in batches:
            for item, words in zip(batch["item_id"].to_pylist(), hasher.texts(batch["text"]), strict=True):
                words = words.view(np.int64)
                size = min(length, len(words))
                rows = np.lib.stride_tricks.sliding_window_view(words, size) if size else []
                yield pa.RecordBatch.from_pydict(
                    {"item_id": pa.array([item] * len(rows), pa.int64()), "words": pa.array(list(rows), pa.list_(pa.int64()))}
                )

    named = benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    return named.mapInArrow(cut, "item_id long, words array<long>").distinct()


def _shingle_counts(documents: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """In how many documents each of the sorted shingles ``wanted`` occurs."""
    shared = documents.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, hasher = shared.value, WordHasher(letter_digit_bytes())
        total = np.zeros(len(known), dtype=np.int64)
        for batch in batches:
            for words in hasher.texts(batch["text"]):
                have = shingles(words, SHINGLE)
                at = np.minimum(np.searchsorted(known, have), len(known) - 1)
                total[np.unique(at[known[at] == have])] += 1
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"at": seen, "n": total[seen]})

    counts = np.zeros(len(wanted), dtype=np.int64)
    for row in documents.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["at"]] = row["n"]
    return counts


def _index(rows: pa.Table, documents: DataFrame) -> WindowIndex:
    """Windows keyed by the shingle that the fewest documents hold."""
    column = rows["words"].combine_chunks()
    lengths = column.value_lengths().to_numpy().astype(np.int64)
    words = np.zeros((len(lengths), lengths.max()), dtype=np.uint64)
    words[np.arange(words.shape[1]) < lengths[:, None]] = column.flatten().to_numpy().view(np.uint64)
    options = [shingles(w[:n], SHINGLE) for w, n in zip(words, lengths, strict=True)]
    wanted = np.unique(np.concatenate(options))
    counts = _shingle_counts(documents, wanted)
    offsets = np.array([int(np.argmin(counts[np.searchsorted(wanted, o)])) for o in options])
    keys = np.array([o[k] for o, k in zip(options, offsets, strict=True)], dtype=np.uint64)
    order = np.argsort(keys, kind="stable")
    items = rows["item_id"].to_numpy()
    return WindowIndex(keys[order], offsets[order], words[order], lengths[order], items[order])


def _scanner(index) -> Callable:
    """A column function giving the words, hit word ranges and items of a text."""

    @F.arrow_udf(_RESULT)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher, windows = WordHasher(letter_digit_bytes()), WindowIndex(**index.value) if index else None
        kind = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.int64()))])
        for texts in batches:
            out = []
            for words in hasher.texts(texts):
                row = {"n_words": len(words), "hits": [], "items": []}
                if windows and len(words):
                    start, which = windows.matches(words)
                    if len(start):
                        change = np.bincount(start, minlength=len(words) + 1)[: len(words) + 1] - np.bincount(
                            start + windows.lengths[which], minlength=len(words) + 1
                        )
                        inside = np.concatenate([[False], np.cumsum(change) > 0])
                        edges = np.flatnonzero(inside[1:] != inside[:-1])
                        row["hits"] = [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2], strict=True)]
                        row["items"] = np.unique(windows.items[which]).tolist()
                out.append(row)
            yield pa.array(out, kind)

    return scan.asNondeterministic()  # keeps Spark from scanning a text again for each use of the result


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` with a column ``passages``: what each text holds of the ``benchmark (item_id, text)``.

    ``passages`` has ``n_words``, ``hits`` (ranges of words that lie in some
    occurring window, end exclusive) and ``items`` (ids whose windows occur).
    An item of fewer words than ``window`` is one window; one without words, or
    without an id, has none.  A null text has no words.  Every input row gives
    one row; an input column called ``passages`` is replaced.
    """
    spark = documents.sparkSession
    windows = stored(_window_table(benchmark, window), "windows")
    total = windows.count()
    passes = max(1, -(-total // WINDOWS_PER_PASS))
    found = documents.drop("passages")
    names, parts = found.columns, []
    for k in range(passes):
        rows = windows.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).toArrow() if total else []
        index = spark.sparkContext.broadcast(vars(_index(rows, documents))) if len(rows) else None
        parts.append(f"_{uuid.uuid4().hex}")
        found = found.withColumn(parts[-1], _scanner(index)("text"))
    if passes == 1:
        return found.withColumnRenamed(parts[0], "passages")
    merged = F.struct(
        F.col(parts[0])["n_words"].alias("n_words"),
        merge_ranges(F.concat(*(F.col(p)["hits"] for p in parts))).alias("hits"),
        F.array_distinct(F.concat(*(F.col(p)["items"] for p in parts))).alias("items"),
    )
    return found.select(*names, merged.alias("passages"))


def merge_ranges(ranges):
    """Overlapping and touching ranges of an array joined into one each."""
    empty = F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)")

    def add(done, x):
        last = F.element_at(done, -1)
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"))))
        return F.when((F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= x["start"]), joined).otherwise(F.concat(done, F.array(x)))

    return F.aggregate(F.array_sort(ranges), empty, add)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in benchmark passages, and of which items."""
    found = find_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    hits = F.aggregate("passages.hits", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    items = F.array_join(F.array_sort(F.transform("passages.items", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id", "passages.n_words", hits.alias("n_hit"), F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (F.size("passages.hits") > 0).alias("contaminated"),
    )
