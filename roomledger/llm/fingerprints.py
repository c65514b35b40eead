"""Near-duplicate texts by 64-bit fingerprints that differ in few bits.

Texts that share most of their word runs have fingerprints that differ in few
bits (SimHash).  All fingerprints within a radius are found exactly:

1. Texts with the same fingerprint count as one.
2. Fingerprints are put into tiles by how many bits are set in each quarter.
   Two fingerprints differ in at least as many bits as these counts do together,
   so only tiles whose counts are within the radius are compared.  A large tile
   is dealt out over several blocks.
3. A pair of blocks is compared in numpy, every fingerprint with every other.
   Of a crowd of similar fingerprints only as many links are kept as hold it
   together.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from roomledger.llm.components import connected_components
from roomledger.llm.text import text_bytes
from roomledger.settings import discard, stored
from roomledger.sources.tables import read_table

SHINGLE = 3
#: Most differing bits of a link.
RADIUS = 2
SEED = 42
#: Fingerprints in a block, about.
BLOCK = 1024
QUARTERS = 4
_TOGETHER = 1 << 16


def bit_majority(hashes: Iterator[np.ndarray]) -> int:
    """The bits that are set in over half of all hashes, given in several arrays."""
    counts, total = np.zeros(64, dtype=np.int64), 0
    for part in hashes:
        # Sums of 255 bits fit in a byte, which numpy adds fastest.
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        whole = len(bits) // 255 * 255
        counts += np.add.reduce(bits[:whole].reshape(-1, 255, 64), axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        counts += bits[whole:].sum(axis=0, dtype=np.int64)
        total += len(part)
    return int(sum(1 << i for i in np.flatnonzero(2 * counts > total).tolist()))


def fingerprint(text: bytes, length: int = SHINGLE) -> int:
    """The fingerprint of a text's runs of ``length`` words, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(length, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts, ends = np.concatenate([[0], ends[:-size]]), ends[size - 1 :] - 1

    def hashed() -> Iterator[np.ndarray]:
        for at in range(0, len(starts), _TOGETHER):
            runs = zip(starts[at : at + _TOGETHER].tolist(), ends[at : at + _TOGETHER].tolist(), strict=True)
            yield np.array([xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in runs], dtype=np.uint64)

    return bit_majority(hashed())


def text_fingerprint(text: Column | str, length: int = SHINGLE) -> Column:
    """``fingerprint`` of a text column as a long; 0 for null."""

    @F.arrow_udf(LongType())
    def of(texts: pa.Array) -> pa.Array:
        found = [0 if raw is None else fingerprint(raw.tobytes(), length) for raw in text_bytes(texts)]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return of(text)


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links between two arrays of fingerprints: enough to hold all linked ones together.

    A link is left out where links found before already join its ends.
    """
    found, group = [], np.arange(len(right))
    for at in range(0, len(left), 64):
        rows = left[at : at + 64]
        near = np.bitwise_count(rows[:, None] ^ right[None, :]) <= radius
        near &= rows[:, None] != right[None, :]
        for i in np.flatnonzero(near.any(axis=1)):
            hits = np.flatnonzero(near[i])
            groups, first = np.unique(group[hits], return_index=True)
            found += [(int(rows[i]), int(right[j])) for j in hits[first]]
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
    return found


def _counts(value: Column) -> list[Column]:
    """Set bits in each quarter of a fingerprint."""
    width = 64 // QUARTERS
    return [F.bit_count(F.shiftrightunsigned(value, width * k).bitwiseAND(F.lit((1 << width) - 1))) for k in range(QUARTERS)]


def _steps(radius: int) -> list[tuple[int, ...]]:
    """How the counts of two tiles may differ, one of each pair of opposite ways; none first."""
    ways = itertools.product(range(-radius, radius + 1), repeat=QUARTERS)
    return sorted(way for way in ways if sum(map(abs, way)) <= radius and way >= (0,) * QUARTERS)


def fingerprint_links(values: DataFrame, radius: int = RADIUS, block: int = BLOCK) -> DataFrame:
    """Links ``(u, v)`` that join all fingerprints of ``values (fingerprint)`` within ``radius`` bits.

    ``values`` is a stored table of distinct longs.
    """
    names = [f"c{k}" for k in range(QUARTERS)]
    tiled = values.select("fingerprint", *[c.alias(n) for c, n in zip(_counts(F.col("fingerprint")), names, strict=True)])
    # One row for each way to count the bits of four quarters, 83,521 at most.
    tiles = stored(tiled.groupBy(*names).agg(F.ceil(F.count("*") / block).alias("blocks")), "tiles")
    dealt = tiled.join(F.broadcast(tiles), names).withColumn("block", F.pmod(F.xxhash64("fingerprint"), "blocks"))
    blocks = stored(dealt.groupBy(*names, "block").agg(F.collect_list("fingerprint").alias("members")), "blocks")

    ways = F.explode(F.array(*[F.struct(*[F.lit(x).alias(f"d{k}") for k, x in enumerate(way)]) for way in _steps(radius)]))
    sent = blocks.withColumnRenamed("block", "from").withColumnRenamed("members", "visitors").withColumn("way", ways)
    inside = F.expr(" and ".join(f"way.d{k} = 0" for k in range(QUARTERS)))
    sent = sent.select(inside.alias("inside"), "from", "visitors", *[(F.col(n) + F.col(f"way.d{k}")).alias(n) for k, n in enumerate(names)])
    sent = sent.join(F.broadcast(tiles), names).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = sent.where("not inside or block >= from").join(blocks, [*names, "block"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for visitors, members in zip(batch["visitors"], batch["members"], strict=True):
                sides = [x.values.to_numpy(zero_copy_only=False).view(np.uint64) for x in (visitors, members)]
                links += close_pairs(*sides, radius)
            ends = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_pydict({"u": ends[:, 0], "v": ends[:, 1]})

    links = stored(pairs.select("visitors", "members").mapInArrow(compare, "u long, v long"), "fingerprint-links")
    discard(tiles, blocks)
    return links


def similar_fingerprints(documents: DataFrame, length: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``documents (doc_id, text)``.

    ``fingerprint`` has 16 hexadecimal digits.  Documents link when theirs
    differ in at most ``radius`` bits; ``component_id`` is the smallest id that
    links lead to.  A null text or one without words has fingerprint zero, which
    links like any other.  Rows that share an id keep their own fingerprints.  A
    row without an id links others but names no component; without any id in it
    a component has none.
    """
    prints = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_fingerprint("text", length).alias("fingerprint")), "fingerprints")
    values = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    links = fingerprint_links(values.select("fingerprint"), radius)
    parts = connected_components(links).withColumnRenamed("node", "fingerprint")
    named = stored(values.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")), "fingerprint-groups")
    groups = named.groupBy("component").agg(F.min("least").alias("component_id"))
    found = prints.join(stored(named.join(groups, "component").select("fingerprint", "component_id"), "fingerprint-names"), "fingerprint")
    discard(values, links, named)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    return similar_fingerprints(read_table(spark, data_dir, "documents"))
