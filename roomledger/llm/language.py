"""Language identification by the pieces that words are made of.

Each language has a probability for every piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; its probability in a language is the
sum over all of them, found by a forward pass along its bytes.  A text goes to
the language in which its words are likeliest.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.sampling import bounded_sample, in_fold
from roomledger.llm.text import MASKS, WordHasher, letter_bytes
from roomledger.sources.tables import read_table

#: Documents of each language that the piece probabilities are learned from, about.
DOCUMENTS_PER_LANGUAGE = 1000
#: Result for texts without letters.
UNKNOWN = "und"

_LONGEST_PIECE = 8
_LONGEST_WORD = 32
#: Keeps products over a word's pieces away from zero: each byte counts this much more.
_SCALE = 32.0
_ROUNDS = 4
_FOLDS, _HELD_OUT = 4, 2


def vocabulary(path: str | None = None) -> np.ndarray:
    """The vocabulary's letter pieces of up to eight bytes as ascending numbers, a space marking a word's start.

    ``path`` is a sentencepiece model file; without it, the one in the folder
    that the environment variable TOKENIZER_DIR names.  Single bytes are always
    in, so every word can be cut.
    """
    import sentencepiece

    reader = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = {reader.id_to_piece(i).replace("▁", " ").lower() for i in range(reader.get_piece_size())}
    pieces = {t.encode() for t in texts if t.strip().isalpha()} | {bytes([b]) for b in range(1, 256)}
    return np.array(sorted(int.from_bytes(p, "little") for p in pieces if len(p) <= _LONGEST_PIECE), dtype=np.uint64)


class Lattice:
    """All ways to cut words of equal length into pieces."""

    def __init__(self, words: np.ndarray, keys: np.ndarray):
        """``words``: a row of bytes for each word; ``keys``: see ``vocabulary``."""
        count, size = words.shape
        self.size, self.missing = size + 1, len(keys)
        padded = np.zeros((count, size + 1 + _LONGEST_PIECE), dtype=np.uint8)
        padded[:, 0], padded[:, 1 : size + 1] = 0x20, words
        eights = np.ndarray((count, size + 1), dtype="<u8", buffer=padded, strides=(padded.shape[1], 1))
        self.pieces = {}
        for start in range(self.size):
            for length in range(1, min(_LONGEST_PIECE, self.size - start) + 1):
                value = eights[:, start] & MASKS[length]
                at = np.minimum(np.searchsorted(keys, value), len(keys) - 1)
                self.pieces[start, start + length] = np.where(keys[at] == value, at, self.missing)

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Scaled probability of the first bytes of each word, by end, word and language."""
        count = len(self.pieces[0, 1])
        total = np.zeros((self.size + 1, count, chances.shape[1]))
        total[0] = 1
        for (start, end), piece in sorted(self.pieces.items(), key=lambda x: x[0][1]):
            total[end] += total[start] * chances[piece]
        return total

    def expected(self, chances: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is used in words seen ``times`` often, over all ways to cut them; for one language."""
        ahead, behind = self.forward(chances)[:, :, 0], np.zeros((self.size + 1, len(times)))
        behind[self.size] = times / ahead[self.size]
        used = np.zeros(len(chances))
        for (start, end), piece in sorted(self.pieces.items(), key=lambda x: -x[0][1]):
            share = chances[piece, 0] * behind[end]
            behind[start] += share
            used += np.bincount(piece, share * ahead[start], len(chances))
        return used


def _scaled(chances: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Piece probabilities times a constant for each byte, and zero for a piece that is missing."""
    lengths = np.searchsorted(MASKS[1:], keys, side="left") + 1
    return np.vstack([chances * _SCALE ** lengths[:, None], np.zeros((1, chances.shape[1]))])


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Which words have a length, and their bytes as a matrix; at most some thousands at a time."""
    lengths = np.array([len(w) for w in words])
    for size in np.unique(lengths):
        for at in np.array_split(same := np.flatnonzero(lengths == size), -(-len(same) // 4096)):
            yield at, np.frombuffer(b"".join(words[i] for i in at), dtype=np.uint8).reshape(len(at), size)


def piece_chances(words: list[bytes], times: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Probability of each piece in a language whose ``words`` were seen ``times`` often, by expectation maximisation."""
    lattices = [(Lattice(rows, keys), times[at].astype(float)) for at, rows in _by_length(words)]
    chances = np.full((len(keys), 1), 1 / len(keys))
    for _ in range(_ROUNDS):
        used = sum(lattice.expected(_scaled(chances, keys), n) for lattice, n in lattices)[:-1] + 0.05
        chances = (used / used.sum())[:, None]
    return chances[:, 0]


def _lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts.cast(pa.string()))


def learn_languages(documents: DataFrame, keys: np.ndarray, most: int = DOCUMENTS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Piece probabilities by language, learned from ``documents (doc_id, text, lang)``.

    About ``most`` documents of each language are used, chosen by id.  Rows
    without text, language or id teach nothing.
    """
    shared = documents.sparkSession.sparkContext.broadcast(keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(letter_bytes(), _LONGEST_WORD)
        for batch in batches:
            for lang in batch["lang"].unique():
                for block in hasher.blocks(_lower(batch["text"].filter(pc.equal(batch["lang"], lang)))):
                    _, at, times = np.unique(block.hashes, return_index=True, return_counts=True)
                    words = [block.text[a:b] for a, b in zip(block.starts[at], block.ends[at], strict=True)]
                    yield pa.RecordBatch.from_pydict({"lang": [lang.as_py()] * len(words), "word": pa.array(words, pa.binary()), "n": times.astype(np.int64)})

    def fit(group: pa.Table) -> pa.Table:
        chances = piece_chances(group["word"].to_pylist(), group["n"].to_numpy(), shared.value)
        return pa.table({"lang": group["lang"][:1], "chances": pa.array([chances], pa.list_(pa.float64()))})

    known = documents.where("text is not null").select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    words = bounded_sample(known, "lang", most).select("lang", "text").mapInArrow(count, "lang string, word binary, n long")
    counted = words.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    rows = counted.groupBy("lang").applyInArrow(fit, "lang string, chances array<double>").collect()
    return {r["lang"]: np.array(r["chances"]) for r in sorted(rows)}


class Identifier:
    """Scores texts under the piece probabilities of several languages."""

    def __init__(self, keys: np.ndarray, languages: dict[str, np.ndarray]):
        self.keys, self.names = keys, list(languages)
        self.chances = _scaled(np.column_stack(list(languages.values())), keys) if languages else np.zeros((len(keys) + 1, 0))
        self.hasher = WordHasher(letter_bytes(), _LONGEST_WORD)
        self.known, self.scores = np.zeros(0, dtype=np.uint64), np.zeros((0, len(languages)), dtype=np.float32)

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Log-probability of each word in each language, summed over all ways to cut it."""
        result = np.zeros((len(words), len(self.names)), dtype=np.float32)
        for at, rows in _by_length(words):
            total = Lattice(rows, self.keys).forward(self.chances)[-1]
            result[at] = np.log(total) - (rows.shape[1] + 1) * np.log(_SCALE)
        return result

    def texts(self, column: pa.Array) -> Iterator[tuple[str, float]]:
        """Language and its probability for each text."""
        letters = iter(pc.match_substring_regex(column, r"\pL").to_pylist())
        for block in self.hasher.blocks(_lower(column)):
            words, at, back = np.unique(block.hashes, return_index=True, return_inverse=True)
            fresh = at[~np.isin(words, self.known, assume_unique=True)]
            if len(fresh):
                if len(self.known) > 1_000_000:  # forget, so that memory stays bounded
                    self.known, self.scores, fresh = self.known[:0], self.scores[:0], at
                new = self.word_scores([block.text[a:b] for a, b in zip(block.starts[fresh], block.ends[fresh], strict=True)])
                known, scores = np.concatenate([self.known, block.hashes[fresh]]), np.concatenate([self.scores, new])
                order = np.argsort(known, kind="stable")
                self.known, self.scores = known[order], scores[order]
            each = self.scores[np.searchsorted(self.known, words)[back]]
            sums = np.vstack([np.zeros((1, len(self.names))), np.cumsum(each, axis=0, dtype=np.float64)])
            for total in sums[block.first[1:]] - sums[block.first[:-1]]:
                if next(letters) and len(total):
                    best = int(np.argmax(total))
                    yield self.names[best], float(1 / np.exp(total - total[best]).sum())
                else:
                    yield UNKNOWN, 0.0


def identified(spark: SparkSession, text: Column | str, keys: np.ndarray, languages: dict[str, np.ndarray]) -> Column:
    """``(language, score)`` of a text column; ``und`` and 0 for null, for texts without a letter, and if no language is known."""
    model = spark.sparkContext.broadcast((keys, languages))

    @F.arrow_udf("language string, score double")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Identifier(*model.value)
        for texts in batches:
            names, scores = zip(*scorer.texts(texts), strict=True) if len(texts) else ((), ())
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    return scan.asNondeterministic()(text)  # keeps Spark from scanning a text again for each use of the result


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those whose language is given."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    keys = vocabulary()
    languages = learn_languages(documents.where(~in_fold("doc_id", _FOLDS, _HELD_OUT)), keys)
    found = documents.select("doc_id", identified(spark, "text", keys, languages).alias("found"))
    return found.select("doc_id", in_fold("doc_id", _FOLDS, _HELD_OUT).alias("held_out"), F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))
