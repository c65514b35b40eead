"""Words and shingles of texts as 64-bit hashes, computed with numpy on UTF-8 bytes.

Works straight on the buffers of an Arrow string column.  A word is a maximal
run of the bytes that a class of bytes allows; letters A-Z count as a-z.
Hashes depend only on the bytes, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_BASE = 0x9E3779B97F4A7C15
_TOGETHER = 1 << 17
#: Keeps the first k bytes of a number read from text.
MASKS = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)


def non_space_bytes() -> np.ndarray:
    """Bytes of words that only ASCII white space ends."""
    allowed = np.ones(256, dtype=bool)
    allowed[list(_SPACE)] = False
    return allowed


def letter_digit_bytes() -> np.ndarray:
    """Bytes of words made of ASCII letters, digits and all non-ASCII characters."""
    allowed = np.zeros(256, dtype=bool)
    for first, last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
        allowed[first : last + 1] = True
    return allowed


def letter_bytes() -> np.ndarray:
    """Bytes of words made of ASCII letters and all non-ASCII characters."""
    allowed = letter_digit_bytes()
    allowed[0x30:0x3A] = False
    return allowed


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> Iterator[np.ndarray | None]:
    """The UTF-8 bytes of each text, without copying; None for null."""
    if pa.types.is_null(column.type):
        yield from [None] * len(column)
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset :]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for i, known in enumerate(valid):
        yield raw[ends[i] : ends[i + 1]] if known else None


@dataclass
class Words:
    """The words of neighbouring texts."""

    raw: bytes  # each text followed by a line break
    text: bytes  # the same in lower case, eight zero bytes at the end
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # the word that each text begins with, and how many words there are

    def eights(self) -> np.ndarray:
        """Eight bytes from every place of the text, read as one number."""
        return np.ndarray(len(self.text) - 8, dtype="<u8", buffer=self.text, strides=(1,))

    def heads(self, size: int) -> np.ndarray:
        """The first ``size`` bytes, at most eight, of each word as a number."""
        return self.eights()[self.starts] & MASKS[np.minimum(self.ends - self.starts, size)]


class WordHasher:
    """Hashes the words of texts; words of more than ``longest`` bytes are cut into several."""

    def __init__(self, allowed: np.ndarray, longest: int | None = None):
        self.inside, self.longest = allowed.astype(np.uint8).tobytes(), longest

    def spans(self, raw: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of each word."""
        inside = np.frombuffer(b"\0" + raw.translate(self.inside) + b"\0", dtype=np.uint8)
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        if self.longest and len(starts) and (ends - starts).max() > self.longest:
            parts = -(-(ends - starts) // self.longest)
            nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            starts = np.repeat(starts, parts) + nth * self.longest
            ends = np.minimum(np.repeat(ends, parts), starts + self.longest)
        return starts, ends

    def _hashed(self, texts: list[bytes]) -> Words:
        raw = b"\n".join(texts) + b"\n"
        starts, ends = self.spans(raw)
        found = Words(raw, raw.lower() + bytes(8), starts, ends, starts, starts)
        eights, left = found.eights(), ends - starts
        result = mix((eights[starts] & MASKS[np.minimum(left, 8)]) + left.astype(np.uint64) * np.uint64(_BASE))
        long, done = np.flatnonzero(left > 8), 8
        while len(long):
            part = eights[starts[long] + done] & MASKS[np.minimum(left[long] - done, 8)]
            result[long] = mix(result[long] * np.uint64(_BASE) + part)
            done += 8
            long = long[left[long] > done]
        begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        found.hashes, found.first = result, np.searchsorted(starts, begins)
        return found

    def blocks(self, column: pa.Array) -> Iterator[Words]:
        """The words of a column, several neighbouring texts at a time; a null text has none."""
        held, size = [], 0
        for raw in text_bytes(column):
            held.append(b"" if raw is None else raw.tobytes())
            size += len(held[-1])
            if size >= _TOGETHER:
                yield self._hashed(held)
                held, size = [], 0
        if held:
            yield self._hashed(held)

    def texts(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The word hashes of each text of a column; none for null."""
        for block in self.blocks(column):
            yield from np.split(block.hashes, block.first[1:-1])


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Words between ASCII white space; none in a null text."""
    return pa.array([0 if raw is None else len(raw.tobytes().split()) for raw in text_bytes(texts)], pa.int64())


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words; a shorter text that has words is one run."""
    size = min(length, len(words))
    if not size:
        return np.zeros(0, dtype=np.uint64)
    count = len(words) - size + 1
    total = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + count]
    return mix(total)
