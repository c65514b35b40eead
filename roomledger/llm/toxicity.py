"""Toxicity of texts, judged by the labelled examples most like them.

Texts are compared by the TF-IDF cosine of the terms that speak for toxicity:
words and word beginnings that are much more frequent in toxic examples.  The
nearest examples are found exactly.  Examples lie in blocks, and an inverted
index gives the most that each term can add in a block; blocks are opened in
order of what they could reach, until none can beat the neighbours found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from roomledger.llm.sampling import bounded_sample, in_fold
from roomledger.llm.text import WordHasher, Words, letter_digit_bytes, mix, shingles
from roomledger.settings import stored
from roomledger.sources.tables import read_table

#: Labelled examples of each label, about.
EXAMPLES_PER_LABEL = 8000
#: Terms kept at most, those that tell the labels apart best.
VOCABULARY = 20_000
NEIGHBOURS = 15
#: A score from here on counts as toxic.
THRESHOLD = 0.3

_BEGINNINGS = (4, 5)
_BLOCK = 32
#: Least log-likelihood ratio of a term, far beyond chance for a vocabulary of millions.
_EVIDENCE = 40.0
#: Votes that the share of toxic texts among those without any term counts for.
_PRIOR_VOTES = 0.5
_FOLDS, _HELD_OUT = 4, 2


def _terms(block: Words) -> Iterator[np.ndarray]:
    """Hashes of the words and of their first bytes, one array for each kind of term."""
    yield block.hashes
    for size in _BEGINNINGS:
        yield mix(block.heads(size) + np.uint64(size << 56))


class Vocabulary:
    """Counts known terms in texts."""

    def __init__(self, terms: np.ndarray):
        self.terms, self.hints = np.sort(terms), np.zeros(1 << 16, dtype=bool)
        self.hints[self.terms & np.uint64(0xFFFF)] = True

    def counts(self, block: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of the known terms of each text, ascending, and how often each occurs."""
        texts, found = np.repeat(np.arange(len(block.first) - 1), np.diff(block.first)), []
        if len(self.terms):
            for terms in _terms(block):
                at = np.flatnonzero(self.hints[terms & np.uint64(0xFFFF)])
                place = np.minimum(np.searchsorted(self.terms, terms[at]), len(self.terms) - 1)
                same = self.terms[place] == terms[at]
                found.append(texts[at[same]] * len(self.terms) + place[same])
        both, times = np.unique(np.concatenate(found) if found else np.zeros(0, dtype=np.int64), return_counts=True)
        cuts = np.searchsorted(both, np.arange(len(block.first)) * len(self.terms))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield both[a:b] % max(len(self.terms), 1), times[a:b]


class ExampleIndex:
    """Exact nearest examples by TF-IDF cosine."""

    def __init__(self, size: int, vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, weights: np.ndarray, ids: np.ndarray):
        """``vectors``: term places and counts of each example; ``weights``: how many documents an example stands for."""
        empty = np.array([not len(terms) for terms, _ in vectors], dtype=bool)
        total = weights[empty].sum()
        self.base = float((weights * labels)[empty].sum() / total) if total else 0.0
        held = np.bincount(np.concatenate([t for t, _ in vectors] or [np.zeros(0, dtype=np.int64)]).astype(np.int64), minlength=size)
        self.idf = np.log((1 + len(vectors)) / (1 + held)) + 1
        # Examples that share their rarest term stand together, which keeps block bounds tight.
        order = sorted(np.flatnonzero(~empty), key=lambda i: (vectors[i][0][np.argmax(self.idf[vectors[i][0]])], ids[i]))
        self.labels, self.weights, self.ids = labels[order], weights[order], ids[order]
        rows = [(vectors[i][0], self.weigh(*vectors[i])) for i in order]
        self.begins = np.cumsum([0] + [len(t) for t, _ in rows])
        self.terms = np.concatenate([t for t, _ in rows] or [np.zeros(0, dtype=np.int64)]).astype(np.int64)
        self.values = np.concatenate([v for _, v in rows] or [np.zeros(0)])
        block = np.repeat(np.arange(len(rows)) // _BLOCK, np.diff(self.begins))
        self.blocks = -(-len(rows) // _BLOCK)
        keys, back = np.unique(self.terms * max(self.blocks, 1) + block, return_inverse=True)
        self.most = np.zeros(len(keys))
        np.maximum.at(self.most, back, self.values)
        self.lists, self.at = np.searchsorted(keys, np.arange(size + 1) * max(self.blocks, 1)), keys % max(self.blocks, 1)

    @classmethod
    def restored(cls, state: dict) -> ExampleIndex:
        """The index whose ``vars`` are given."""
        index = cls.__new__(cls)
        vars(index).update(state)
        return index

    def weigh(self, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        """TF-IDF weights of unit length."""
        values = (1 + np.log(times)) * self.idf[terms]
        return values / np.sqrt((values**2).sum())

    def nearest(self, terms: np.ndarray, times: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` examples of largest cosine above zero, ties by id, and their cosines."""
        if not len(terms) or not self.blocks:
            return np.zeros(0, dtype=np.int64), np.zeros(0)
        values, bound, dense = self.weigh(terms, times), np.zeros(self.blocks), np.zeros(len(self.idf))
        dense[terms] = values
        for term, value in zip(terms, values, strict=True):
            part = slice(self.lists[term], self.lists[term + 1])
            bound[self.at[part]] += value * self.most[part]
        order = np.argsort(-bound, kind="stable")
        found, near, done, step = np.zeros(0, dtype=np.int64), np.zeros(0), 0, 4
        while done < len(order) and bound[order[done]] > 0 and (len(near) < most or bound[order[done]] >= near[-1] - 1e-9):
            for block in order[done : done + step]:
                first, last = block * _BLOCK, min((block + 1) * _BLOCK, len(self.ids))
                part = slice(self.begins[first], self.begins[last])
                cosine = np.add.reduceat(self.values[part] * dense[self.terms[part]], self.begins[first:last] - self.begins[first])
                found, near = np.concatenate([found, np.arange(first, last)]), np.concatenate([near, cosine])
            best = np.lexsort((self.ids[found], -np.round(near, 9)))[:most]
            found, near, done = found[best], near[best], done + step
        return found[near > 0], near[near > 0]

    def score(self, terms: np.ndarray, times: np.ndarray, most: int) -> tuple[float, np.ndarray]:
        """Probability of toxicity from the neighbours' votes, and the neighbours' ids."""
        found, near = self.nearest(terms, times, most)
        votes = self.weights[found] / (1.05 - np.minimum(near, 1))
        rest = _PRIOR_VOTES * (self.weights.min() if len(self.weights) else 1.0)
        return float(((votes * self.labels[found]).sum() + rest * self.base) / (votes.sum() + rest)), self.ids[found]


@F.arrow_udf(ArrayType(LongType()))
def _sketch(texts: pa.Array) -> pa.Array:
    """Two shingles drawn from each text's words; near copies mostly draw the same."""
    found = []
    for words in WordHasher(letter_digit_bytes()).texts(texts):
        have = shingles(words, 4).view(np.int64)
        found.append([have.min(), have.max()] if len(have) else [0, 0])
    return pa.array(found, pa.list_(pa.int64()))


def _without_copies(examples: DataFrame) -> DataFrame:
    """One example of each group of near copies, so that their words don't pass for telling ones."""
    drawn = stored(examples.withColumn("_sketch", _sketch("text")), "examples")
    for k in range(2):
        first = drawn.groupBy("toxic", F.col("_sketch")[k].alias("_drawn")).agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct()
        drawn = drawn.join(first, "doc_id", "left_semi")
    return drawn.drop("_sketch")


def learn_toxicity(documents: DataFrame, labels: DataFrame, most: int = EXAMPLES_PER_LABEL) -> tuple[Vocabulary, ExampleIndex]:
    """Terms and examples from ``documents (doc_id, text)`` and ``labels (doc_id, toxic)``, about ``most`` of each label.

    A document with several labels counts as toxic if one says so.  Null labels,
    ids and texts teach nothing.
    """
    spark = documents.sparkSession
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    chosen = bounded_sample(known, "toxic", most)  # so few rows that every task can hold them
    texts = documents.where("text is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    examples = stored(_without_copies(texts.join(F.broadcast(chosen), "doc_id")), "distinct-examples")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(letter_digit_bytes())
        for batch in batches:
            toxic, at = batch["toxic"].to_numpy(), 0
            for block in hasher.blocks(batch["text"]):
                count = len(block.first) - 1
                texts, label = np.repeat(np.arange(count), np.diff(block.first)), toxic[at : at + count]
                at += count
                each = []
                for terms in _terms(block):
                    order = np.lexsort((texts, terms))
                    new = np.ones(len(order), dtype=bool)
                    new[1:] = (terms[order][1:] != terms[order][:-1]) | (texts[order][1:] != texts[order][:-1])
                    each.append((terms[order][new], label[texts[order][new]]))
                terms, is_toxic = (np.concatenate(x) for x in zip(*each, strict=True))
                seen, back = np.unique(terms, return_inverse=True)
                bad, all_ = np.bincount(back, is_toxic, len(seen)), np.bincount(back, minlength=len(seen))
                yield pa.RecordBatch.from_pydict({"term": seen.view(np.int64), "bad": bad.astype(np.int64), "good": (all_ - bad).astype(np.int64)})

    sizes = {r["toxic"]: r["n"] for r in examples.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    bads, goods = F.lit(float(sizes.get(1, 0))), F.lit(float(sizes.get(0, 0)))
    found = examples.select("text", "toxic").mapInArrow(spread, "term long, bad long, good long").groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    share = (F.col("bad") + F.col("good")) / (bads + goods)
    part = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    ratio = 2 * (part(F.col("bad"), bads * share) + part(F.col("good"), goods * share) + part(bads - F.col("bad"), bads * (1 - share)) + part(goods - F.col("good"), goods * (1 - share)))
    telling = found.withColumn("ratio", ratio).where((F.col("ratio") >= _EVIDENCE) & (F.col("bad") * goods > 3 * F.col("good") * bads))
    top = telling.orderBy(F.desc("ratio"), "term").limit(VOCABULARY).select("term").toArrow()
    vocabulary = Vocabulary(top["term"].to_numpy().astype(np.int64).view(np.uint64))
    shared = spark.sparkContext.broadcast(vocabulary.terms)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, known = WordHasher(letter_digit_bytes()), Vocabulary(shared.value)
        for batch in batches:
            terms, times = zip(*(x for block in hasher.blocks(batch["text"]) for x in known.counts(block)), strict=True) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "toxic": batch["toxic"], "share": batch["_share"], "terms": pa.array(terms, pa.list_(pa.int64())), "times": pa.array(times, pa.list_(pa.int64()))}
            )

    rows = examples.mapInArrow(describe, "doc_id long, toxic int, share double, terms array<long>, times array<long>").orderBy("doc_id", "terms").toArrow()
    vectors = [(np.array(a, dtype=np.int64), np.array(b)) for a, b in zip(rows["terms"].to_pylist(), rows["times"].to_pylist(), strict=True)]
    label, share, ids = (rows[c].to_numpy() for c in ("toxic", "share", "doc_id"))
    return vocabulary, ExampleIndex(len(vocabulary.terms), vectors, label, 1 / share, ids)


def toxicity(spark: SparkSession, text: Column | str, vocabulary: Vocabulary, index: ExampleIndex, neighbours: int = NEIGHBOURS) -> Column:
    """``(score, examples)`` of a text column: probability of toxicity and the ids of the nearest examples.

    A text without any telling term, an empty or a null text has no neighbours
    and gets the share of toxic examples among such texts.
    """
    model = spark.sparkContext.broadcast((vocabulary.terms, vars(index)))  # plain arrays, so tasks can read them without this library

    @F.arrow_udf("score double, examples array<long>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        terms, examples, hasher = Vocabulary(model.value[0]), ExampleIndex.restored(model.value[1]), WordHasher(letter_digit_bytes())
        for texts in batches:
            found = [examples.score(*x, neighbours) for block in hasher.blocks(texts) for x in terms.counts(block)]
            yield pa.StructArray.from_arrays([pa.array([s for s, _ in found], pa.float64()), pa.array([i for _, i in found], pa.list_(pa.int64()))], ["score", "examples"])

    return scan.asNondeterministic()(text)  # keeps Spark from scanning a text again for each use of the result


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from three quarters of the labelled ones."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~in_fold("doc_id", _FOLDS, _HELD_OUT))
    found = documents.select("doc_id", toxicity(spark, "text", *learn_toxicity(documents, labels)).alias("found"))
    score = F.col("found.score")
    return found.select("doc_id", in_fold("doc_id", _FOLDS, _HELD_OUT).alias("held_out"), score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"))
