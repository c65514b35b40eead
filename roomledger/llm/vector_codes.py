"""Compressing vectors to short codes: one index into a small codebook for each part of a vector.

Components are whole numbers, so codes and errors are exact and reruns agree.
Codebooks are learnt in rounds.  Each round assigns every part to its nearest
entry, then moves every entry to the mean of its parts.

Most entries are too far from a part to be worth measuring again.  For each part
and each group of entries, a bound from below is kept on the distance to the
group's entries, with the round it was measured in.  The history of codebooks
tells how far an entry has moved since that round.  This net way is never longer
than the sum of its single moves, so the bound stays tight.  Only groups whose
bound has fallen to the distance of the part's own entry are measured anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.settings import discard, stored
from roomledger.sources.tables import read_table

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Entries that share a bound.
GROUP = 16
#: Larger whole numbers could overflow an error of 64 bits.
LARGEST = 1 << 26
_FARTHEST = np.iinfo(np.uint16).max
_ROWS = 2048

STATE = "vec_id long, label int, parts binary, codes binary, bounds binary, stamps binary"


def _root_down(squares: np.ndarray) -> np.ndarray:
    """The largest whole numbers whose squares are not above ``squares``."""
    root = np.floor(np.sqrt(squares.astype(np.float64))).astype(np.int64)
    return root - (root * root > squares)


def _root_up(squares: np.ndarray) -> np.ndarray:
    root = _root_down(squares)
    return root + (root * root < squares)


def _groups(entries: int) -> list[slice]:
    return [slice(at, min(at + GROUP, entries)) for at in range(0, entries, GROUP)]


class PartCodes:
    """The nearest entries of vectors' parts, with what is known of the distances to the others."""

    def __init__(self, history: list[np.ndarray]):
        self.history = history  # codebooks of all rounds so far: part, entry, position
        self.now = len(history) - 1
        self.groups = _groups(history[0].shape[1])

    def start(self, vectors: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes, bounds and stamps that rule nothing out."""
        shape = (vectors, self.history[0].shape[0], len(self.groups))
        return np.zeros(shape[:2], np.uint8), np.zeros(shape, np.uint16), np.zeros(shape, np.uint8)

    def moved(self, part: int, group: slice) -> np.ndarray:
        """For each earlier round, the farthest that an entry of the group now is from its place then."""
        book = self.history[-1][part, group]
        return np.array([_root_up(((book - old[part, group]) ** 2).sum(axis=1)).max() for old in self.history])

    def assign(self, parts: np.ndarray, codes: np.ndarray, bounds: np.ndarray, stamps: np.ndarray) -> np.ndarray:
        """Move ``codes`` to the nearest entries, of equally near ones the first; the squared distances.

        ``bounds`` hold for all entries of a group but the part's own.
        """
        errors = np.empty(codes.shape, dtype=np.int64)
        for part, book in enumerate(self.history[-1]):
            values, own = parts[:, part], codes[:, part].astype(np.int64)
            own_error = ((values - book[own]) ** 2).sum(axis=1)
            best, code, measured = own_error.copy(), own.copy(), []
            for g, group in enumerate(self.groups):
                bound = bounds[:, part, g].astype(np.int64) - self.moved(part, group)[stamps[:, part, g]]
                near = np.flatnonzero((bound <= 0) | (bound * bound <= own_error))
                distances = ((values[near, None] - book[None, group]) ** 2).sum(axis=2)
                first = distances.argmin(axis=1)
                least, entry = distances[np.arange(len(near)), first], group.start + first
                better = (least < best[near]) | (least == best[near]) & (entry < code[near])
                best[near[better]], code[near[better]] = least[better], entry[better]
                measured.append((near, distances, bound))
            for g, (group, (near, distances, bound)) in enumerate(zip(self.groups, measured, strict=True)):
                # An entry that lost a part counts among the others of its group from now on.
                lost = np.flatnonzero((own != code) & (own >= group.start) & (own < group.stop))
                bounds[lost, part, g] = np.minimum(np.clip(bound[lost], 0, _FARTHEST), np.minimum(_root_down(own_error[lost]), _FARTHEST))
                stamps[lost, part, g] = self.now
                held = np.flatnonzero((code[near] >= group.start) & (code[near] < group.stop))
                distances[held, code[near[held]] - group.start] = np.iinfo(np.int64).max >> 2
                bounds[near, part, g] = np.minimum(_root_down(distances.min(axis=1)), _FARTHEST)
                stamps[near, part, g] = self.now
            codes[:, part], errors[:, part] = code, best
        return errors


def _unpacked(batch: pa.RecordBatch, name: str, kind: type, *shape: int) -> np.ndarray:
    """A column of packed arrays as one array that can be changed."""
    return np.frombuffer(b"".join(batch[name].to_pylist()), dtype=kind).reshape(batch.num_rows, *shape).copy()


def _packed(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            yield batch.slice(at, _ROWS)


def _assigned(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """``state`` with each part at its nearest entry, and ``error``: the squared distances of a vector's parts."""
    parts, _, width = history[0].shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PartCodes(history)
        for batch in _blocks(batches):
            values = _unpacked(batch, "parts", np.int32, parts, width).astype(np.int64)
            if len(history) == 1:
                codes, bounds, stamps = finder.start(batch.num_rows)
            else:
                codes = _unpacked(batch, "codes", np.uint8, parts)
                bounds, stamps = (_unpacked(batch, name, kind, parts, len(finder.groups)) for name, kind in (("bounds", np.uint16), ("stamps", np.uint8)))
            errors = finder.assign(values, codes, bounds, stamps).sum(axis=1)
            yield pa.RecordBatch.from_pydict(
                {"vec_id": batch["vec_id"], "label": batch["label"], "parts": batch["parts"], "codes": _packed(codes),
                 "bounds": _packed(bounds), "stamps": _packed(stamps), "error": pa.array(errors)}
            )

    return state.mapInArrow(assign, STATE + ", error long")


def _moved(state: DataFrame, book: np.ndarray) -> np.ndarray:
    """The codebook with every used entry at the mean of its parts, rounded down."""
    parts, entries, width = book.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width + 1), dtype=np.int64)
        for batch in _blocks(batches):
            values = _unpacked(batch, "parts", np.int32, parts, width)
            slots = _unpacked(batch, "codes", np.uint8, parts) + np.arange(parts) * entries
            np.add.at(sums[:, 0], slots.ravel(), 1)
            np.add.at(sums[:, 1:], slots.ravel(), values.reshape(-1, width))
        used = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_pydict({"slot": pa.array(used), "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))})

    # One row for each entry, however many vectors there are.
    summed = state.select("parts", "codes").mapInArrow(add, "slot long, sums array<long>").groupBy("slot").agg(
        *[F.sum(F.col("sums")[k].cast("decimal(38,0)")).alias(f"s{k}") for k in range(width + 1)]
    )
    moved = book.reshape(-1, width).copy()
    for slot, count, *total in summed.collect():
        moved[slot] = [int(x) // int(count) for x in total]
    return moved.reshape(book.shape)


def _whole_numbers(vectors: DataFrame, scale: int, parts: int) -> DataFrame:
    """``(vec_id, label, numbers)`` for usable vectors: components times ``scale``, rounded down."""
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    usable = (F.size("embedding") > 0) & (F.size("embedding") % parts == 0) & fits
    return vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"), scaled.alias("numbers"))


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, label, codes, error)`` for ``vectors (vec_id, embedding, label)``, and the codebooks.

    ``codes`` holds a byte for each part, ``error`` the squared distance between
    the vector's whole numbers and its entries.  Codebooks start as the parts of
    the vectors with the smallest ids.  An entry without parts stays in place.

    Vectors that are null or empty, or hold a null, non-finite or very large
    component (2**26 or more after scaling), take no part; nor do those whose
    length differs from that of the vector with the smallest id or cannot be cut
    into ``parts``.  Rows that repeat an id count each.  Without vectors the
    codebooks are empty.
    """
    spark = vectors.sparkSession
    usable = _whole_numbers(vectors, scale, parts)
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "numbers").select("vec_id", "numbers")
    length = next((len(row.numbers) for row in first.limit(1).collect()), 0)
    alike = usable.where(F.size("numbers") == length)
    if not length:
        return spark.createDataFrame([], "vec_id long, label int, codes binary, error long"), np.zeros((parts, 0, 0), dtype=np.int64)
    first = first.where(F.size("numbers") == length).limit(entries).collect()
    history = [np.array([row.numbers for row in first], dtype=np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch["numbers"].flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"], "label": batch["label"], "parts": _packed(numbers)})

    state = stored(_assigned(alike.mapInArrow(pack, "vec_id long, label int, parts binary"), history), "part-codes")
    for _ in range(rounds):
        history.append(_moved(state, history[-1]))
        last, state = state, stored(_assigned(state, history), "part-codes")
        discard(last)
    return state.select("vec_id", "label", "codes", "error"), history[-1]


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every usable vector, its error, and the error of all vectors with its label."""
    coded, books = compress(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
