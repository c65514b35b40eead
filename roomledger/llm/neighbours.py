"""Approximate nearest neighbours by searching a graph of near vectors.

NN-descent builds the graph: a neighbour of a neighbour is likely a neighbour,
so in each round every vector introduces the vectors around it to each other,
and all keep the nearest they have met.  A search starts at a few vectors and
walks the graph towards the query, keeping a beam of the nearest found, until
no vector in the beam has unseen neighbours.

Equal vectors are one node, so a large group of copies costs no more than one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roomledger.settings import stored
from roomledger.sources.tables import read_table

#: Edges of each node.
DEGREE = 30
#: Rounds of introductions.
ROUNDS = 3
#: Nearest nodes that a search keeps.
BEAM = 160

_NEIGHBOURS = 10
_QUERY_STEP = 100
#: Vectors that are compared with each other at the start, in runs along a random order.
_RUN = 256
_STARTS = 8
_LISTS = "node long, ids array<long>, far array<float>"


@dataclass
class Graph:
    """``nodes (node, vector)``, ``edges (node, ids, far)`` with the nearest first, and ``members (node, vec_id)``."""

    nodes: DataFrame
    edges: DataFrame
    members: DataFrame


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances between the rows of two matrices.

    Both are taken from the first row of ``b``, so vectors that nearly agree keep their order.
    """
    a, b = a - b[:1], b - b[:1]
    return np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0)


def _lists(nodes: np.ndarray, ids: np.ndarray, far: np.ndarray, most: int) -> pa.RecordBatch:
    """The ``most`` nearest different ids of each node, from single edges."""
    order = np.lexsort((far, ids, nodes))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (nodes[order][1:] != nodes[order][:-1]) | (ids[order][1:] != ids[order][:-1])
    order = order[new & (nodes[order] != ids[order])]
    order = order[np.lexsort((ids[order], far[order], nodes[order]))]
    first = np.flatnonzero(np.diff(nodes[order], prepend=nodes[order][:1] - 1)) if len(order) else order
    sizes = np.diff(np.append(first, len(order)))
    kept = order[np.arange(len(order)) - np.repeat(first, sizes) < most]
    ends = pa.array(np.concatenate([[0], np.cumsum(np.minimum(sizes, most))]), pa.int32())
    return pa.RecordBatch.from_pydict(
        {"node": nodes[order[first]], "ids": pa.ListArray.from_arrays(ends, pa.array(ids[kept])), "far": pa.ListArray.from_arrays(ends, pa.array(far[kept].astype(np.float32)))}
    )


def _merged(lists: DataFrame, most: int) -> DataFrame:
    """One list for each node from several."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, far = batch["ids"].flatten(), batch["far"].flatten()  # lists of lists
            sizes = np.add.reduceat(np.append(ids.value_lengths().to_numpy(), 0), batch["ids"].offsets.to_numpy()[:-1] - batch["ids"].offsets[0].as_py()) if len(ids) else np.zeros(batch.num_rows, dtype=np.int64)
            yield _lists(np.repeat(batch["node"].to_numpy(), sizes), ids.flatten().to_numpy(), far.flatten().to_numpy(), most)

    gathered = lists.groupBy("node").agg(F.collect_list("ids").alias("ids"), F.collect_list("far").alias("far"))
    return gathered.mapInArrow(merge, _LISTS)


def _ordered(seed: int) -> Callable:
    """A function placing vectors along a random order in which near ones mostly stand near."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["vector"]).astype(np.float64)
            line = np.random.default_rng(seed).normal(size=(vectors.shape[1], 9))
            along = vectors @ line / (np.sqrt((vectors**2).sum(axis=1)) + 1e-30)[:, None]
            side = np.bitwise_xor.accumulate((along[:, :8] > 0).astype(np.int64), axis=1) @ (1 << np.arange(8)[::-1])
            yield pa.RecordBatch.from_pydict({"node": batch["node"], "vector": batch["vector"], "place": side + np.arctan(along[:, 8]) / 4})

    return place


def _in_runs(degree: int) -> Callable:
    """A function comparing vectors with those that stand near them in their partition."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, vectors = batch["node"].to_numpy(), _matrix(batch["vector"]).astype(np.float32)
            for at in np.array_split(np.arange(len(nodes)), max(1, len(nodes) // _RUN)):
                far = _distances(vectors[at], vectors[at])
                near = np.argpartition(far, min(degree, len(at) - 1), axis=1)[:, : degree + 1]
                yield _lists(np.repeat(nodes[at], near.shape[1]), nodes[at][near].ravel(), np.take_along_axis(far, near, axis=1).ravel(), degree)

    return compare


def _introduce(degree: int) -> Callable:
    """A function comparing all vectors that gathered at a node with each other."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            met, ends = batch["met"].flatten(), np.append(batch["met"].offsets.to_numpy()[:-1], batch["met"].offsets[-1].as_py()) - batch["met"].offsets[0].as_py()
            nodes, limit = met.field("node").to_numpy(), met.field("limit").to_numpy()
            vectors = np.frombuffer(b"".join(met.field("packed").to_pylist()), dtype=np.float32).reshape(len(nodes), -1)
            found = []
            for a, b in zip(ends[:-1], ends[1:], strict=True):
                far = _distances(vectors[a:b], vectors[a:b])
                i, j = np.nonzero(far < limit[a:b, None])
                found.append((nodes[a + i], nodes[a + j], far[i, j]))
            yield _lists(*(np.concatenate(x) for x in zip(*found, strict=True)), degree)

    return compare


def build_graph(vectors: DataFrame, degree: int = DEGREE, rounds: int = ROUNDS, copies: int = _NEIGHBOURS + 1) -> Graph:
    """The neighbour graph of ``vectors (vec_id, embedding)``.

    Vectors that are null or zero, or hold null or non-finite numbers, take no
    part, nor do those of another length than most.  Rows that repeat count once.  Each node keeps the
    ``copies`` smallest ids of its equal vectors, as many as a search can return.
    """
    usable = vectors.where(
        F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    ).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("vector"))
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    named = usable.where(F.size("vector") == (length["n"] if length else 0)).select("vec_id", F.xxhash64("vector").alias("node"), "vector")
    members = named.select("node", "vec_id").distinct().withColumn("nth", F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))).where(F.col("nth") <= copies).drop("nth")
    nodes = stored(named.groupBy("node").agg(F.any_value("vector").alias("vector")), "vectors")

    start = [
        nodes.mapInArrow(_ordered(seed), "node long, vector array<float>, place double")
        .repartitionByRange("place").sortWithinPartitions("place").select("node", "vector").mapInArrow(_in_runs(degree), _LISTS)
        for seed in (1, 2, 3)
    ]
    edges = stored(_merged(start[0].unionByName(start[1]).unionByName(start[2]), degree), "edges")

    @F.arrow_udf("binary")
    def packed(column: pa.Array) -> pa.Array:
        return pa.array([row.astype(np.float32).tobytes() for row in _matrix(column)], pa.binary())

    small = stored(nodes.select("node", packed("vector").alias("packed")), "packed")
    for _ in range(rounds):
        single = edges.select("node", F.explode("ids").alias("id"))
        # A node meets its neighbours and some of those that have it as theirs; popular nodes would meet nearly all.
        back = single.select(F.col("id").alias("at"), "node").withColumn("nth", F.row_number().over(Window.partitionBy("at").orderBy(F.xxhash64("node")))).where(F.col("nth") <= degree).drop("nth")
        guests = single.select(F.col("node").alias("at"), F.col("id").alias("node")).unionByName(back).unionByName(edges.select(F.col("node").alias("at"), "node")).distinct()
        limits = edges.select("node", F.when(F.size("far") < degree, F.lit(float("inf"))).otherwise(F.element_at("far", -1)).cast("float").alias("limit"))
        met = guests.join(small.join(limits, "node"), "node").groupBy("at").agg(F.collect_list(F.struct("node", "limit", "packed")).alias("met"))
        found = met.select("met").mapInArrow(_introduce(degree), _LISTS)
        edges = stored(_merged(edges.unionByName(found), degree), "edges")
    return Graph(nodes, edges, members)


def search(graph: Graph, queries: DataFrame, most: int = _NEIGHBOURS, beam: int = BEAM) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the nearest vectors found for each of ``queries (query_id, vector)``.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller ``vec_id``.  A row of the index with the query's own id is left out.
    """
    asked = stored(queries.select("query_id", "vector"), "queries")
    starts = F.broadcast(graph.nodes.orderBy(F.abs("node")).limit(_STARTS).select("node"))
    # A query that is itself in the graph also starts at its own node.
    frontier = asked.select("query_id").crossJoin(starts).unionByName(asked.select("query_id", F.xxhash64("vector").alias("node"))).distinct()
    state = asked.select("query_id", "vector", F.expr("cast(array() as array<long>)").alias("ids"), F.expr("cast(array() as array<float>)").alias("far"), F.expr("cast(array() as array<long>)").alias("seen"))

    def advance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in range(batch.num_rows):
                vector, ids, far, seen, met = (batch[c][row] for c in ("vector", "ids", "far", "seen", "met"))
                ids, far, seen = (x.values.to_numpy(zero_copy_only=False) for x in (ids, far, seen))
                if met.is_valid and len(met):
                    new = met.values.field("node").to_numpy()
                    close = _distances(_matrix(met.values.field("vector")).astype(np.float64), vector.values.to_numpy(zero_copy_only=False).astype(np.float64)[None, :])[:, 0]
                    ids, at = np.unique(np.concatenate([ids, new]), return_index=True)
                    far = np.concatenate([far, close])[at]
                    best = np.lexsort((ids, far))[:beam]
                    ids, far = ids[best], far[best]
                out.append((ids, far, np.setdiff1d(ids, seen), np.union1d(seen, ids)))
            ids, far, fresh, seen = zip(*out, strict=True) if out else ((),) * 4
            yield pa.RecordBatch.from_pydict(
                {"query_id": batch["query_id"], "vector": batch["vector"], "ids": pa.array(ids, pa.list_(pa.int64())), "far": pa.array(far, pa.list_(pa.float32())),
                 "fresh": pa.array(fresh, pa.list_(pa.int64())), "seen": pa.array(seen, pa.list_(pa.int64()))}
            )

    while True:
        met = frontier.join(graph.nodes, "node").groupBy("query_id").agg(F.collect_list(F.struct("node", "vector")).alias("met"))
        walked = state.join(met, "query_id", "left").select("query_id", "vector", "ids", "far", "seen", "met")
        state = stored(walked.mapInArrow(advance, "query_id long, vector array<float>, ids array<long>, far array<float>, fresh array<long>, seen array<long>"), "beams")
        if not state.where(F.size("fresh") > 0).limit(1).count():
            break
        open_ = state.select("query_id", "seen", F.explode("fresh").alias("node")).join(graph.edges, "node")
        frontier = open_.select("query_id", F.explode(F.array_except("ids", "seen")).alias("node")).distinct()

    found = state.select("query_id", F.col("vector").alias("asked"), F.explode("ids").alias("node")).join(graph.nodes, "node")
    apart = F.sqrt(F.aggregate(F.zip_with("asked", "vector", lambda a, b: (a.cast("double") - b) * (a.cast("double") - b)), F.lit(0.0), lambda s, x: s + x))
    near = found.select("query_id", "node", apart.alias("score")).join(graph.members, "node").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= most)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every hundredth one, among all others.

    An id asks once: where it has several vectors, with the first in order.
    """
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    graph = build_graph(vectors)
    usable = vectors.join(graph.nodes.select("node"), F.xxhash64(F.col("embedding").cast("array<float>")) == F.col("node"), "left_semi")
    asked = usable.where(F.col("vec_id") % _QUERY_STEP == 0).select(F.col("vec_id").cast("long").alias("query_id"), F.col("embedding").cast("array<float>").alias("vector"))
    return search(graph, asked.groupBy("query_id").agg(F.min("vector").alias("vector")))
