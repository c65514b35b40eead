"""Text quality from a linear-chain conditional random field over lines.

Every line is good or bad.  How likely each is depends on the line's own
features, on those of the lines beside it, and on the label before it.  The
forward-backward algorithm gives each line's probability of being good, and a
document's quality is their mean, weighted by line length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.sampling import bounded_sample, in_fold
from roomledger.llm.text import WordHasher, Words, mix, non_space_bytes
from roomledger.sources.tables import read_table

#: Labelled documents of each label that the field is fitted on, about.
DOCUMENTS_PER_LABEL = 1000
#: Lines of a long document are learned from in chains of this many.
CHAIN = 64
#: Chains that the field is fitted on at most.
MOST_CHAINS = 5_000
#: A score from here on counts as good.
THRESHOLD = 0.5

_FOLDS, _HELD_OUT = 3, 1


def _byte_classes() -> np.ndarray:
    """A row for each class of bytes: upper case, lower case or non-ASCII, digits, sentence marks, other marks."""
    every = np.arange(256)
    upper, digit = (every >= 0x41) & (every <= 0x5A), (every >= 0x30) & (every <= 0x39)
    lower = (every >= 0x61) & (every <= 0x7A) | (every >= 0x80)
    sentence = np.isin(every, list(b".,;:'\"?()-"))
    return np.array([upper, lower, digit, sentence, (every > 0x20) & ~(upper | lower | digit | sentence)])


FEATURES = (
    "upper", "digit", "sentence", "other", "words without letters", "words like the one before", "different words", "word length", "line length", "line repeated",
)


def line_features(block: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of the lines that hold words: a row for each, its length in bytes, and the text that it belongs to."""
    raw = block.raw
    data = np.frombuffer(raw, dtype=np.uint8)
    breaks = np.flatnonzero(data == 0x0A)
    line = np.searchsorted(breaks, block.starts)
    first = np.flatnonzero(np.diff(line, prepend=-1))
    if not len(first):
        return np.zeros((0, len(FEATURES)), dtype=np.float32), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    last = np.append(first[1:], len(line))
    words, begins, ends = last - first, block.starts[first], block.ends[last - 1]
    counts = []
    for kind in _byte_classes():
        total = np.concatenate([[0], np.cumsum(np.frombuffer(raw.translate(kind.astype(np.uint8).tobytes()), dtype=np.uint8), dtype=np.int64)])
        counts.append((total[ends] - total[begins], total[block.ends] - total[block.starts]))
    solid = sum(c for c, _ in counts)
    per_line = lambda flags: np.add.reduceat(flags.astype(np.int64), first)
    same = np.concatenate([[False], (block.hashes[1:] == block.hashes[:-1]) & (line[1:] == line[:-1])])
    nth = np.repeat(np.arange(len(first)), words)
    own = np.unique(mix(block.hashes + mix(nth.astype(np.uint64))), return_index=True)[1]
    different = np.bincount(nth[own], minlength=len(first))
    text = np.searchsorted(block.first, first, side="right") - 1
    whole = mix(np.add.reduceat(block.hashes * np.uint64(3) + np.uint64(1), first) + mix(text.astype(np.uint64)))
    _, back, times = np.unique(whole, return_inverse=True, return_counts=True)
    rows = np.column_stack([
        counts[0][0] / solid, counts[2][0] / solid, np.minimum(counts[3][0] / words, 2), counts[4][0] / solid, per_line(counts[0][1] + counts[1][1] == 0) / words,
        per_line(same) / words, different / words, np.log1p(solid / words) / 4, np.log1p(words) / 6, times[back] > 1,
    ])
    return rows.astype(np.float32), ends - begins, text


def with_neighbours(rows: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Each line's features and their square roots, then those of the lines before and after it in its text, and a constant."""
    rows = np.hstack([rows, np.sqrt(rows)])
    before, after = np.zeros_like(rows), np.zeros_like(rows)
    together = (text[1:] == text[:-1])[:, None]
    before[1:], after[:-1] = rows[:-1] * together, rows[1:] * together
    return np.hstack([rows, before, after, np.ones((len(rows), 1), dtype=np.float32)])


def fit_field(chains: list[np.ndarray], labels: np.ndarray, steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Line weights and the 2 x 2 transition scores that make the chains' labels likeliest.

    All lines of a chain carry its label.  Both labels weigh alike, whatever
    their numbers.  Found by gradient ascent with momentum on all chains at once.
    """
    size, width = max(len(c) for c in chains), chains[0].shape[1]
    x, inside = np.zeros((len(chains), size, width), dtype=np.float32), np.zeros((len(chains), size), dtype=bool)
    for i, chain in enumerate(chains):
        x[i, : len(chain)], inside[i, : len(chain)] = chain, True
    share = np.where(labels == 1, 0.5 / max((labels == 1).sum(), 1), 0.5 / max((labels == 0).sum(), 1))
    theta, moved, spread = np.zeros(width + 4), np.zeros(width + 4), np.zeros(width + 4)
    lengths = inside.sum(axis=1)
    for step in range(1, steps + 1):
        moves = theta[width:].reshape(2, 2)
        emit = np.stack([np.zeros((len(chains), size)), x @ theta[:width].astype(np.float32)], axis=2)
        ahead, behind = np.zeros_like(emit), np.zeros_like(emit)
        ahead[:, 0] = emit[:, 0]
        for t in range(1, size):
            new = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + emit[:, t]
            ahead[:, t] = np.where(inside[:, t, None], new, ahead[:, t - 1])
        for t in range(size - 2, -1, -1):
            new = np.logaddexp.reduce(moves + (emit[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(inside[:, t + 1, None], new, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        good = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None]) * inside
        slope = np.einsum("ntf,nt->f", x, ((labels[:, None] * inside - good) * (share / lengths)[:, None]).astype(np.float32))
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (emit + behind)[:, 1:, None, :] - total[:, None, None, None]) * inside[:, 1:, None, None]
        seen = np.zeros((2, 2))
        np.add.at(seen, (labels, labels), (lengths - 1) * share / lengths)
        slope = np.concatenate([slope, (seen - np.einsum("ntab,n->ab", pairs, share / lengths)).ravel()]) - 1e-4 * theta
        moved, spread = 0.9 * moved + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta += 0.1 * (moved / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return theta[:width], theta[width:].reshape(2, 2)


def good_lines(emit: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Probability that each line of one text is good, by forward-backward on log-odds."""
    (bad_bad, bad_good), (good_bad, good_good) = np.exp(moves - moves.max()).tolist()

    def passed(odds: float) -> float:
        """Log-odds of a line from those of the line beside it alone."""
        x = math.exp(min(max(odds, -500.0), 500.0))
        return math.log((bad_good + x * good_good + 1e-300) / (bad_bad + x * good_bad + 1e-300))

    own = emit.tolist()
    ahead, behind = own[:], [0.0] * len(own)
    for t in range(1, len(own)):
        ahead[t] += passed(ahead[t - 1])
    # Backwards a line's label leads to the next one, so the mixed transitions change places.
    bad_good, good_bad = good_bad, bad_good
    for t in range(len(own) - 2, -1, -1):
        behind[t] = passed(behind[t + 1] + own[t + 1])
    return 1 / (1 + np.exp(-np.clip(np.array(ahead) + behind, -500, 500)))


def _lines(column: pa.Array) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Features with neighbours, and lengths, of the lines of each text; for some texts at a time."""
    hasher = WordHasher(non_space_bytes())
    for block in hasher.blocks(column):
        rows, sizes, text = line_features(block)
        wide, cuts = with_neighbours(rows, text), np.searchsorted(text, np.arange(1, len(block.first) - 1))
        yield list(zip(np.split(wide, cuts), np.split(sizes, cuts), strict=True))


def learn_quality(documents: DataFrame, labels: DataFrame, most: int = DOCUMENTS_PER_LABEL) -> tuple[np.ndarray, np.ndarray] | None:
    """The field's weights and transitions, from ``documents (doc_id, text)`` and ``labels (doc_id, quality)``.

    About ``most`` documents of each label are used.  A document with several
    labels counts as bad if one says so.  Null labels, ids and texts teach
    nothing; without examples of both labels there is no field.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min(F.col("quality").cast("int")).alias("quality"))
    chosen = bounded_sample(known, "quality", most)  # so few rows that every task can hold them

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, at = batch["quality"].to_pylist(), 0
            for texts in _lines(batch["text"]):
                chains = [(label[at + i], wide[k : k + CHAIN].tobytes()) for i, (wide, _) in enumerate(texts) for k in range(0, len(wide), CHAIN)]
                at += len(texts)
                yield pa.RecordBatch.from_pydict({"quality": pa.array([y for y, _ in chains], pa.int32()), "chain": pa.array([c for _, c in chains], pa.binary())})

    texts = documents.where("text is not null").select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    chains = texts.select("text", "quality").mapInArrow(cut, "quality int, chain binary").orderBy(F.xxhash64("chain"), "quality").limit(MOST_CHAINS).toArrow()
    label = chains["quality"].to_numpy()
    if not (label == 0).any() or not (label == 1).any():
        return None
    width = 6 * len(FEATURES) + 1
    return fit_field([np.frombuffer(c, dtype=np.float32).reshape(-1, width) for c in chains["chain"].to_pylist()], label)


def quality(spark: SparkSession, text: Column | str, field: tuple[np.ndarray, np.ndarray] | None) -> Column:
    """``(score, good)`` of a text column: the document's quality and each line's probability of being good.

    Lines without words count for nothing.  A null text and one without words
    have quality 0; without a field, every other text has 0.5.
    """
    model = spark.sparkContext.broadcast(field)

    @F.arrow_udf("score double, good array<float>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores, lines = [], []
            for several in _lines(texts):
                for wide, sizes in several:
                    good = good_lines(wide @ model.value[0], model.value[1]) if model.value else np.full(len(wide), 0.5)
                    lines.append(good)
                    scores.append(float(np.average(good, weights=sizes)) if len(good) else 0.0)
            yield pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(lines, pa.list_(pa.float32()))], ["score", "good"])

    return scan.asNondeterministic()(text)  # keeps Spark from scanning a text again for each use of the result


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document is, learned from two thirds of the labelled ones."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~in_fold("doc_id", _FOLDS, _HELD_OUT))
    found = documents.select("doc_id", quality(spark, "text", learn_quality(documents, labels)).alias("found"))
    score = F.col("found.score")
    return found.select("doc_id", in_fold("doc_id", _FOLDS, _HELD_OUT).alias("held_out"), score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"))
