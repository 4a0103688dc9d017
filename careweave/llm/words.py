"""Words of whole texts as numpy arrays, for use inside Arrow map functions.

A word is a maximal run of bytes other than space and the five ASCII control
characters tab to carriage return. Texts are handled as UTF-8, in blocks cut
at white space, so the working memory of one block does not grow with the
length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

U64 = np.uint64
_BLOCK = 1 << 20
_BASE = U64(0x9E3779B97F4A7C13)
_SPACE = bytes(int(byte in (9, 10, 11, 12, 13, 32)) for byte in range(256))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = values.astype(U64, copy=True)
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The hash range, of ``parts`` equal ones, that each hash falls in."""
    return ((hashes >> U64(32)) * U64(parts) >> U64(32)).astype(np.int64)


_powers: dict[str, np.ndarray] = {}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    have = _powers.get("up")
    if have is None or len(have) < length:
        size = max(length, _BLOCK + (1 << 16))
        inverse = pow(int(_BASE), -1, 1 << 64)
        for name, base in (("up", _BASE), ("down", U64(inverse))):
            steps = np.full(size, base, dtype=U64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=U64)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """Words of several texts in order: hash, byte span and text number.

    ``heads`` has, for each length asked for, the hashes of the words' first bytes.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    n_docs: int
    heads: list[np.ndarray]

    def counts(self) -> np.ndarray:
        return np.bincount(self.doc, minlength=self.n_docs)


def _blocks(space: np.ndarray) -> Iterator[tuple[int, int]]:
    """Spans of about a megabyte that end at white space."""
    start, size = 0, len(space)
    while start < size:
        end = min(start + _BLOCK, size)
        while end < size:
            ahead = np.flatnonzero(space[end : end + _BLOCK])
            if len(ahead):
                end += int(ahead[0])
                break
            end = min(end + _BLOCK, size)
        yield start, end
        start = end


def hash_words(texts: list[bytes], heads: tuple[int, ...] = ()) -> Words:
    """Hash every word of the given texts; words never span two texts."""
    joined = b"\n".join(texts)
    buffer = np.frombuffer(joined, dtype=np.uint8)
    space = np.frombuffer(joined.translate(_SPACE), dtype=np.int8)
    hashes, starts, ends, shorter = [], [], [], [[] for _ in heads]
    for lo, hi in _blocks(space):
        part = buffer[lo:hi]
        edges = np.ones(len(part) + 2, dtype=np.int8)
        edges[1:-1] = space[lo:hi]
        turns = np.flatnonzero(edges[1:] != edges[:-1])
        first, last = turns[0::2], turns[1::2]
        if not len(first):
            continue
        up, down = _power_tables(len(part))
        sums = np.zeros(len(part) + 1, dtype=U64)
        np.cumsum((part.astype(U64) + U64(1)) * up[: len(part)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * down[first]))
        for own, length in zip(shorter, heads):
            own.append(mix((sums[np.minimum(last, first + length)] - sums[first]) * down[first]))
        starts.append(first + lo)
        ends.append(last + lo)
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, dtype=kind)
    starts_all = join(starts, np.int64)
    lengths = np.fromiter((len(t) for t in texts), dtype=np.int64, count=len(texts))
    words_before = np.searchsorted(starts_all, np.cumsum(lengths + 1))
    doc = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(words_before, prepend=0))
    return Words(
        join(hashes, U64), starts_all, join(ends, np.int64), doc, len(texts), [join(own, U64) for own in shorter]
    )


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive items, by its first item."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=U64)
    out = np.zeros(n, dtype=U64)
    factor = 1
    for k in range(length):
        factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
        out += hashes[k : k + n] * U64(factor)
    return mix(out)


def whole_runs(doc: np.ndarray, length: int) -> np.ndarray:
    """Which runs of ``length`` items lie within one text, by first item."""
    n = len(doc) - length + 1
    return doc[:n] == doc[length - 1 :] if n > 0 else np.zeros(0, dtype=bool)


def text_groups(texts: list[bytes | None], limit: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``limit`` bytes together; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        own = len(text) if text else 0
        if i > start and size + own > limit:
            yield start, i
            start, size = i, 0
        size += own
    if start < len(texts):
        yield start, len(texts)


def grouped_texts(column: pa.Array, limit: int = 4 << 20) -> Iterator[tuple[int, int, list[bytes]]]:
    """Texts of an Arrow column in groups of about ``limit`` bytes, with the rows they span; only one group is copied."""
    column = column.cast("binary")
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, end, [value or b"" for value in column.slice(start, end - start).to_pylist()]
        start = end


def text_bytes(column) -> list[bytes]:
    """The UTF-8 bytes of an Arrow string column; null counts as empty."""
    return [value or b"" for value in column.cast("binary").to_pylist()]


def text_parts(docs: DataFrame, part_bytes: int = 32 << 20) -> int:
    """How many parts of about ``part_bytes`` the texts make, for work that is divided by hash."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    return max(1, -(-(size or 0) // part_bytes))
