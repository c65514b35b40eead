"""Joining near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact and never lists the pairs of a large group of copies:

1. Documents with equal shingle sets count as one.
2. Two similar sets must share one of the rarest shingles of each.  Documents
   are put into groups by such shared shingles, and a large group is dealt out
   over several.  The members of a group are compared with each other.
3. What was dealt out is brought together again through one document of each
   class found so far, so a large group of copies soon is one class.
4. Documents that share a rare shingle but are not in one class may still be
   similar.  A table of groups by shingles holds the union of each group's rare
   shingles.  A document's overlap with that union bounds its overlap with every
   member, and it visits only groups that pass this bound.  There, the union of
   all shingles gives a closer bound, and only groups that pass are opened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.llm.components import connected_components
from roomledger.llm.sampling import small
from roomledger.llm.text import WordHasher, mix, non_space_bytes, shingles
from roomledger.settings import discard, stored
from roomledger.sources.tables import read_table

SHINGLE = 4
#: Least similarity of a link, in hundredths.
PERCENT = 85
#: Shingles in a group's members, together, above which it is dealt out.
GROUP_SHINGLES = 60_000
#: Visitors that are compared with a group at once.
VISITORS = 64
#: Shingles in the visitors that one task receives for a group, together, about.
CROWD_SHINGLES = 4 * GROUP_SHINGLES
#: Frequent shingles whose order by frequency is known to every task.
FREQUENT = 1 << 19


def _common_shingles(documents: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Frequent shingles, ascending by hash, and about how many documents hold each.

    Only the order in which shingles are tried depends on these counts, never
    the result, so each task reports just what it meets repeatedly.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(non_space_bytes())
        for batch in batches:
            sets = [np.unique(shingles(words, length)) for words in hasher.texts(batch["text"])]
            seen, times = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.zeros(0, np.uint64),) * 2
            often = times >= max(2, len(sets) // 2500)
            yield pa.RecordBatch.from_pydict({"shingle": seen[often].view(np.int64), "n": times[often].astype(np.int64)})

    counted = documents.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counted.where("n >= 8").orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow()
    keys, times = top["shingle"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(keys)
    return keys[order], times[order]


def _shingle_sets(documents: DataFrame, length: int, percent: int) -> DataFrame:
    """``(doc_id, n_shingles, digest, rare)``: set size, identity and the shingles that a similar set must share one of."""
    common = documents.sparkSession.sparkContext.broadcast(_common_shingles(documents, length))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, (known, times) = WordHasher(non_space_bytes()), common.value
        for batch in batches:
            sizes, digests, rare = [], [], []
            for words in hasher.texts(batch["text"]):
                have = np.unique(shingles(words, length))
                sizes.append(len(have))
                digests.append(set_digest(have))
                need = len(have) - -(-percent * len(have) // 100) + 1 if len(have) else 0
                often = np.zeros(len(have), dtype=np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, have), len(known) - 1)
                    often = np.where(known[at] == have, times[at], 0)
                rare.append(have[np.argsort(often, kind="stable")[:need]].view(np.int64))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()), "digest": pa.array(digests, pa.binary()), "rare": pa.array(rare, pa.list_(pa.int64()))}
            )

    return documents.mapInArrow(describe, "doc_id long, n_shingles long, digest binary, rare array<long>")


def set_digest(have: np.ndarray) -> bytes:
    """128 bits that identify a set of shingles."""
    return np.array([have.sum(dtype=np.uint64), mix(have + np.uint64(1)).sum(dtype=np.uint64)]).tobytes()


class _Classes:
    """Joins ids into classes, each named by its smallest."""

    def __init__(self):
        self.leader: dict[int, int] = {}

    def of(self, x: int) -> int:
        while (y := self.leader.get(x, x)) != x:
            self.leader[x] = self.leader.get(y, y)
            x = y
        return x

    def join(self, x: int, y: int) -> bool:
        """Whether the two were apart."""
        x, y = sorted((self.of(x), self.of(y)))
        self.leader[y] = x
        return x != y


def _incidence(sizes: np.ndarray, column: np.ndarray, width: int) -> np.ndarray:
    """Members by shingles: 1 where a member, by its size, holds the shingle of a column; -1 stands for none."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    matrix = np.zeros((len(sizes), width), dtype=np.float32)
    matrix[row[column >= 0], column[column >= 0]] = 1
    return matrix


def _similar(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray, percent: int) -> np.ndarray:
    both = np.rint(left @ right.T).astype(np.int64)
    return 100 * both >= percent * (n_left[:, None] + n_right[None, :] - both)


def _gathered(members: DataFrame, documents: DataFrame, *keys: str) -> DataFrame:
    """``members (doc_id, digest, visits, *keys)`` with their texts, as one list for each value of ``keys``."""
    wanted = stored(members.select("doc_id", "digest", "visits", *keys), "members")
    return documents.join(small(wanted), "doc_id").groupBy(*keys).agg(F.collect_list(F.struct("doc_id", "digest", "visits", "text")).alias("members"))


def _sets_of(members: pa.Array, hasher: WordHasher, length: int) -> tuple[list[tuple[int, np.ndarray]], list[tuple[int, np.ndarray]]]:
    """``(doc_id, shingles)`` of a group's own members and of its visitors, by id; each set of an id once."""
    have = (np.unique(shingles(words, length)) for words in hasher.texts(members.field("text")))
    found: tuple[dict, dict] = {}, {}
    for i, held, digest, visits in zip(members.field("doc_id").to_pylist(), have, members.field("digest").to_pylist(), members.field("visits").to_pylist(), strict=True):
        if set_digest(held) == digest:  # an id may have other texts too, which are members elsewhere or here again
            found[visits][i, digest] = held
    own, visitors = ([(i, held[i, digest]) for i, digest in sorted(held)] for held in found)
    return own, visitors


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"u": pa.array([x for x, _ in found], pa.int64()), "v": pa.array([y for _, y in found], pa.int64())})


def _classes(groups: DataFrame, documents: DataFrame, length: int, percent: int) -> DataFrame:
    """``(doc_id, class)`` for the members of groups: the smallest member that links lead to inside the group."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(non_space_bytes())
        for batch in batches:
            for rows in batch["members"]:
                own, _ = _sets_of(rows.values, hasher, length)
                ids, sizes = [i for i, _ in own], np.array([len(s) for _, s in own])
                union, places = np.unique(np.concatenate([s for _, s in own]), return_inverse=True)
                shared = np.bincount(places) > 1
                matrix = _incidence(sizes, np.where(shared, np.cumsum(shared) - 1, -1)[places], int(shared.sum()))
                classes = _Classes()
                for i, j in zip(*np.nonzero(np.triu(_similar(matrix, matrix, sizes, sizes, percent), 1)), strict=True):
                    classes.join(ids[i], ids[j])
                yield _pairs([(i, classes.of(i)) for i in sorted(set(ids))])

    alone = groups.groupBy("grp").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")).where("n = 1").select("doc_id")
    several = groups.join(alone, "doc_id", "left_anti").withColumn("visits", F.lit(False))
    found = stored(_gathered(several, documents, "grp").select("members").mapInArrow(compare, "u long, v long").toDF("doc_id", "class"), "classes")
    return found.unionByName(alone.withColumn("class", F.col("doc_id")))


def links_of_visitors(members: list[tuple[int, np.ndarray]], visitors: list[tuple[int, np.ndarray]], percent: int) -> list[tuple[int, int]]:
    """Links from ``visitors (id, shingles)`` to ``members`` of a group that keep all linked ones together.

    A visitor shares no more shingles with a member than with the union of all
    members' shingles; only visitors for which that could be enough are compared
    with the members.
    """
    sizes = np.array([len(s) for _, s in members])
    union, places = np.unique(np.concatenate([s for _, s in members]), return_inverse=True)
    classes, links = _Classes(), []
    for begin in range(0, len(visitors), VISITORS):
        some = visitors[begin : begin + VISITORS]
        at = [np.minimum(np.searchsorted(union, s), len(union) - 1) for _, s in some]
        at = [x[union[x] == s] for x, (_, s) in zip(at, some, strict=True)]
        n, bound = np.array([len(s) for _, s in some]), np.array([len(x) for x in at])
        opened = np.flatnonzero(100 * bound >= percent * np.maximum(n, sizes.min()))
        if not len(opened):
            continue
        # Only shingles that some visitor holds matter.
        known = np.unique(np.concatenate([at[i] for i in opened]))
        column = np.full(len(union), -1)
        column[known] = np.arange(len(known))
        left = _incidence(bound[opened], np.concatenate([column[at[i]] for i in opened]), len(known))
        near = _similar(left, _incidence(sizes, column[places], len(known)), n[opened], sizes, percent)
        pairs = ((some[opened[i]][0], members[j][0]) for i, j in zip(*np.nonzero(near), strict=True))
        links += [(x, y) for x, y in pairs if classes.join(x, y)]
    return links


def _visited(groups: DataFrame, visits: DataFrame, documents: DataFrame, length: int, percent: int) -> DataFrame:
    """Links ``(u, v)`` between the documents of ``visits (doc_id, grp)`` and members of the groups that they visit.

    Texts travel, not their shingles, which take several times the room.  A group
    with very many visitors receives them in crowds, each by a task of its own.
    """

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(non_space_bytes())
        for batch in batches:
            for rows in batch["members"]:
                own, visitors = _sets_of(rows.values, hasher, length)
                yield _pairs(links_of_visitors(own, visitors, percent) if own and visitors else [])

    guests = visits.join(groups.select("doc_id", "digest", "n_shingles"), "doc_id")
    crowds = guests.groupBy("grp").agg(F.ceil(F.sum("n_shingles") / CROWD_SHINGLES).alias("crowds"))
    came = guests.join(crowds, "grp").select("doc_id", "digest", "grp", F.pmod(F.xxhash64("doc_id"), "crowds").alias("crowd"), F.lit(True).alias("visits"))
    hosts = groups.join(crowds, "grp").select("doc_id", "digest", "grp", F.explode(F.sequence(F.lit(0).cast("long"), F.col("crowds") - 1)).alias("crowd"), F.lit(False).alias("visits"))
    return _gathered(hosts.unionByName(came), documents, "grp", "crowd").select("members").mapInArrow(receive, "u long, v long")


def _dealt(members: DataFrame) -> DataFrame:
    """``members (doc_id, digest, n_shingles, home)`` with their group and the number of groups of their home."""
    parts = members.groupBy("home").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("parts"))
    return members.join(parts, "home").withColumn("grp", F.xxhash64("home", F.pmod(F.xxhash64("doc_id"), "parts")))


def least_shared(percent: int) -> str:
    """SQL for how many rare shingles a set of ``size`` shingles shares at least with a similar one of ``low`` to ``high``.

    Similar sets differ in few shingles, so most of their rarest ones agree.  How
    many must, follows from both sizes.  But for rounding, the least over a range
    of sizes is at one of its ends; rounding up can make it one less in between.
    """
    need = "ceil({0} * (size + {2}) / {1}) - ceil({0} * {3} / 100) + 1"
    ends = (need.format(percent, 100 + percent, "low", "size"), need.format(percent, 100 + percent, "high", "high"))
    return "least({}, {}) - if(low < high, 1, 0)".format(*ends)


def _met(rare: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The shingles that several documents share, by document, and the groups they make; ``rare`` has one row per set.

    All rare shingles are shuffled here, most of them held by one document only, so they are dealt out just once.
    """
    holders = Window.partitionBy("shingle")
    postings = rare.select("doc_id", "n_shingles", F.explode("rare").alias("shingle"))
    met = postings.select("*", F.min("doc_id").over(holders).alias("first"), F.max("doc_id").over(holders).alias("last"))
    met = stored(met.where("first < last").drop("last"), "shared")
    homes = met.groupBy("doc_id").agg(F.min("first").alias("home")).join(rare.select("doc_id", "digest", "n_shingles"), "doc_id")
    return met, stored(_dealt(homes), "groups")


def _links(met: DataFrame, groups: DataFrame, documents: DataFrame, length: int, percent: int) -> DataFrame:
    """Links ``(u, v)`` among documents with different shingle sets, from what ``_met`` returns, which is discarded."""
    classes = _classes(groups, documents, length, percent)
    links, level = classes.where("doc_id <> class").select(F.col("doc_id").alias("u"), F.col("class").alias("v")), groups
    while True:
        # One document of each class stands for it among the parts of a home that was dealt out.
        leaders = level.where("parts > 1").join(classes.where("doc_id = class").select("doc_id"), "doc_id", "left_semi").drop("parts", "grp")
        left, before = leaders.count(), level.where("parts > 1").count()
        if not left or left == before:
            break
        level = stored(_dealt(leaders), "leaders")
        classes = _classes(level, documents, length, percent)
        links = links.unionByName(classes.where("doc_id <> class").select(F.col("doc_id").alias("u"), F.col("class").alias("v")))
    links = stored(links, "group-links")

    known = connected_components(links)
    placed = met.join(groups.select("doc_id", "grp").distinct(), "doc_id").join(known.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = placed.select("shingle", "doc_id", "n_shingles", "grp", F.coalesce("component", "doc_id").alias("class"))
    apart = placed.groupBy("shingle").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least < most").select("shingle", "least")
    open_ = stored(placed.join(apart, "shingle"), "apart")
    discard(met)
    held = open_.groupBy("shingle", "grp").agg(F.min("class").alias("lowest"), F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    # Of two documents in different classes, the one in the later class visits the other's group.
    fits = "v.shingle = h.shingle and v.grp <> h.grp and v.class > h.lowest and 100 * h.high >= {0} * v.n_shingles and 100 * v.n_shingles >= {0} * h.low".format(percent)
    shares = open_.where("class > least").alias("v").join(held.alias("h"), F.expr(fits)).groupBy("v.doc_id", F.col("v.n_shingles").alias("size"), F.col("h.grp").alias("grp")).agg(
        F.count("*").alias("n"), F.min("h.low").alias("low"), F.max("h.high").alias("high")
    )
    visits = shares.where(F.col("n") >= F.expr(least_shared(percent))).select("doc_id", "grp").distinct()
    visits = stored(visits, "visits")
    discard(open_)

    found = stored(links.unionByName(_visited(groups, visits, documents, length, percent)), "links")
    discard(links, groups, visits)
    return found


def near_duplicates(documents: DataFrame, length: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents (doc_id, text)``.

    Documents link when their sets of ``length``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths; ``component_id`` is the
    smallest id that links lead to.  A text of fewer words is one shingle.  A
    null text or one without words has no shingles and links with nothing.
    Rows that share an id count as one document for links.  A row without an id
    has no component.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = stored(_shingle_sets(texts, length, percent), "shingle-sets")
    usable = sets.where("doc_id is not null and n_shingles > 0")
    same = usable.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("same"))
    named = stored(sets.select("doc_id", "n_shingles", "digest").join(same, ["digest", "n_shingles"], "left"), "set-names")
    rare = usable.join(same.select(F.col("same").alias("doc_id"), "digest"), ["doc_id", "digest"]).dropDuplicates(["doc_id", "digest"])
    several = named.groupBy("doc_id").agg(F.min("same").alias("u"), F.max("same").alias("v")).where("u < v").select("doc_id")
    one_id = named.join(several, "doc_id", "left_semi").select(F.col("doc_id").alias("u"), F.col("same").alias("v"))
    met, groups = _met(rare)
    discard(sets)
    parts = connected_components(_links(met, groups, texts, length, percent).unionByName(one_id))
    return (
        named.withColumn("same", F.coalesce("same", "doc_id"))
        .join(parts.withColumnRenamed("node", "same"), "same", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "same").alias("component_id"))
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-identical texts that each document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
