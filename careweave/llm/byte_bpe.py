"""Byte-level BPE encoding and decoding as a tree reduction over text halves.

Encodings of neighbouring texts form a monoid. A text is halved until a piece
is short enough to encode at once, and two encodings are joined by encoding
again only a window around their border. The window grows on both sides until
it ends where white space follows other characters: no match of the split
pattern reaches over such a place, so every token outside the window is the
one that the whole text would have got there. Where a text has no such place,
the window grows to the whole of both halves.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 2048
FIRST_WINDOW = 32


class TreeCodec:
    """Encodes and decodes texts with the ranks of one vocabulary file."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN, leaf_chars: int = LEAF_CHARS):
        pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._bpe = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._token_bytes = np.zeros(max(ranks.values(), default=-1) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self._token_bytes[rank] = len(token)
        self._leaf = max(2, leaf_chars)

    def _plain(self, text: str) -> np.ndarray:
        return np.array(self._bpe.encode_ordinary(text), dtype="<u4")

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, equal to encoding it in one go."""
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, lo: int, hi: int) -> np.ndarray:
        if hi - lo <= self._leaf:
            return self._plain(text[lo:hi])
        mid = (lo + hi) // 2
        return self._join(text, lo, mid, hi, self._encode(text, lo, mid), self._encode(text, mid, hi))

    @staticmethod
    def _is_stable(text: str, at: int) -> bool:
        return text[at] in " \n" and not text[at - 1].isspace()

    def _join(self, text, lo, mid, hi, left, right) -> np.ndarray:
        start, end = self._window_start(text, lo, mid), self._window_end(text, mid, hi)
        if start == end:
            return np.concatenate((left, right))
        keep = self._tokens_within(left[::-1], len(text[start:mid].encode()))
        drop = self._tokens_within(right, len(text[mid:end].encode()))
        return np.concatenate((left[: len(left) - keep], self._plain(text[start:end]), right[drop:]))

    def _window_start(self, text: str, lo: int, mid: int) -> int:
        """The last stable place of the left half, looked for ever further back."""
        width, seen = FIRST_WINDOW, mid
        while seen > lo:
            edge = max(lo, mid - width)
            for at in range(min(seen, mid), edge, -1):
                if self._is_stable(text, at):
                    return at
            seen, width = edge, width * 2
        return lo

    def _window_end(self, text: str, mid: int, hi: int) -> int:
        """The first stable place of the right half, looked for ever further on."""
        for at in range(mid, hi):
            if self._is_stable(text, at):
                return at
        return hi

    def _tokens_within(self, ids: np.ndarray, n_bytes: int) -> int:
        """How many of the first tokens make up exactly ``n_bytes`` bytes."""
        if n_bytes == 0:
            return 0
        reach = min(len(ids), n_bytes)
        return int(np.searchsorted(np.cumsum(self._token_bytes[ids[:reach]]), n_bytes)) + 1

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of a token sequence; halves decode on their own and concatenate."""
        if len(ids) <= 4 * self._leaf:
            return self._bpe.decode_bytes(ids.tolist())
        mid = len(ids) // 2
        return self.decode(ids[:mid]) + self.decode(ids[mid:])


_codecs: dict[bytes, TreeCodec] = {}


def _codec(rank_lines: bytes, pattern: str) -> TreeCodec:
    key = hashlib.sha256(rank_lines + pattern.encode()).digest()
    if key not in _codecs:
        _codecs[key] = TreeCodec(rank_lines, pattern)
    return _codecs[key]


def _encoder(codec: TreeCodec):
    return lambda text: codec.encode(text or "").tobytes()


def _decoder(codec: TreeCodec):
    return lambda ids: codec.decode(np.frombuffer(ids or b"", dtype="<u4"))


def read_ranks(folder: str | None = None) -> bytes:
    """Contents of the rank file (under 1 MB) in ``folder`` or ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as ranks:
        return ranks.read()


def _map_column(df: DataFrame, source: str, target: str, kind: T.DataType, arrow: pa.DataType, converter) -> DataFrame:
    """Append ``target``, made from ``source`` by what ``converter()`` returns."""
    kept = [name for name in df.columns if name != target]
    df = df.select(*[F.col(f"`{name}`") for name in kept])
    at = kept.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = converter()
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                made = pa.array([convert(v) for v in part.column(at).to_pylist()], type=arrow)
                yield pa.RecordBatch.from_arrays([*part.columns, made], names=[*kept, target])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(target, kind)]))


def encode_texts(
    docs: DataFrame, text: str = "text", into: str = "token_ids",
    tokenizer_dir: str | None = None, pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add the token ids of each whole text as little-endian 32-bit integers.

    Null and empty texts get an empty sequence. A column already named like
    ``into`` is replaced; all others stay. Rows are never moved or dropped.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))
    return _map_column(
        docs, text, into, T.BinaryType(), pa.binary(),
        lambda: _encoder(_codec(ranks.value, pattern)),
    )


def decode_tokens(
    encoded: DataFrame, ids: str = "token_ids", into: str = "decoded",
    tokenizer_dir: str | None = None, pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add the UTF-8 bytes that each token sequence stands for; null gives none."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))
    return _map_column(
        encoded, ids, into, T.BinaryType(), pa.binary(),
        lambda: _decoder(_codec(ranks.value, pattern)),
    )


def encoding_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of each document's encoding and its round trip."""
    encoded = encode_texts(docs.select("doc_id", "text"), tokenizer_dir=tokenizer_dir).drop("text")
    hashed = encoded.select(
        "doc_id", "token_ids",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
    )
    return decode_tokens(hashed, tokenizer_dir=tokenizer_dir).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )
