"""Score texts with an interpolated modified Kneser-Ney bigram model.

Spark counts the model: tasks send sorted arrays of word-pair hashes with
their counts, and each hash range is merged by one task into sorted arrays in
the shared folder. Workers map these files into memory and look hashes up by
binary search, so only the pages they need are read. All pairs are stored, each
in the hash range of its first word.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careweave.llm.document_ids import held_out
from careweave.llm.words import hash_words, mix, part_of, text_bytes, text_groups
from careweave.session import materialize, new_work_path

START, END = mix(np.array([3, 5], dtype=np.uint64))
BASE_ADD = 0.1
_PARTS = "part int, kind string, first binary, second binary, counts binary, path string, numbers array<long>"
_KINDS = [pa.int32(), pa.string(), pa.binary(), pa.binary(), pa.binary(), pa.string(), pa.list_(pa.int64())]
_NAMES = ["part", "kind", "first", "second", "counts", "path", "numbers"]


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, of the token before each, and each token's text number.

    The tokens of a text are its words, A-Z in lower case, and one end.
    """
    words = hash_words([text.lower() for text in texts])
    ends = np.cumsum(words.counts() + 1) - 1
    tokens = np.full(len(words.hashes) + len(texts), END, dtype=np.uint64)
    tokens[np.arange(len(words.hashes)) + words.doc] = words.hashes
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[np.concatenate(([0], ends[:-1] + 1))] = START
    return tokens, before, np.repeat(np.arange(len(texts)), words.counts() + 1)


def pair_hash(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0xD6E8FEB86659FD93) + token)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) if len(starts) else np.zeros(0, np.int64)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in sorted columns."""
    new = np.zeros(len(columns[0]), dtype=bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], type=kind) for k, kind in enumerate(_KINDS)], names=_NAMES)


def _packed(parts: int, kind: str, first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> list[tuple]:
    """One row for each hash range of ``first``, which is sorted."""
    cuts = np.searchsorted(part_of(first, parts), np.arange(parts + 1))
    return [
        (p, kind, first[a:b].tobytes(), second[a:b].tobytes(), counts[a:b].astype(np.uint64).tobytes(), None, None)
        for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b
    ]


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    kinds = {"first": np.uint64, "second": np.uint64, "counts": np.uint64}
    columns = [np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind) for name, kind in kinds.items()]
    return columns[0], columns[1], columns[2].astype(np.int64)


def _store(folder: str, kind: str, keys: np.ndarray, columns: list[np.ndarray]) -> str:
    """Write sorted keys and their columns of counts to a file of a name never used before.

    Most counts are small: all of a file get the width that its largest one needs.
    """
    width = np.min_scalar_type(max((int(column.max(initial=0)) for column in columns), default=0))
    path = f"{folder}/{kind}-{uuid.uuid4().hex}"
    files, inner = pyarrow.fs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
    files.create_dir(os.path.dirname(inner), recursive=True)
    with files.open_output_stream(inner) as out:
        out.write(keys.tobytes())
        for column in columns:
            out.write(column.astype(width).tobytes())
    return path


class HashTable:
    """Sorted key ranges in memory-mapped files, each key with some counts."""

    def __init__(self, files: list[tuple[int, str, int]], parts: int, columns: int):
        self.parts, self.columns = parts, columns
        self.files = {part: self._map(path, size) for part, path, size in files if size}

    def _map(self, path: str, size: int) -> tuple[np.ndarray, np.ndarray]:
        files, inner = pyarrow.fs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
        if isinstance(files, pyarrow.fs.LocalFileSystem):
            raw = np.memmap(inner, dtype=np.uint8, mode="r")
        else:  # a copy that disappears with this process
            with tempfile.TemporaryFile() as copy, files.open_input_stream(inner) as source:
                while block := source.read(1 << 22):
                    copy.write(block)
                copy.flush()
                raw = np.memmap(copy, dtype=np.uint8, mode="r")
        width = np.dtype(f"u{(len(raw) // size - 8) // self.columns}")
        return raw[: 8 * size].view(np.uint64), raw[8 * size :].view(width).reshape(self.columns, size)

    def find(self, keys: np.ndarray, owners: np.ndarray | None = None) -> np.ndarray:
        """The numbers of each key, one row a column; zeros for unknown keys.

        A key is looked up in the hash range of its owner, or in its own.
        """
        part = part_of(keys if owners is None else owners, self.parts)
        order = np.argsort(keys) if owners is None else np.lexsort((keys, part))
        ordered, found = keys[order], np.zeros((self.columns, len(keys)), dtype=np.int64)
        cuts = np.searchsorted(part[order], np.arange(self.parts + 1))
        for part, (known, numbers) in self.files.items():
            asked = slice(cuts[part], cuts[part + 1])
            place = np.minimum(np.searchsorted(known, ordered[asked]), len(known) - 1)
            found[:, order[asked]] = np.where(known[place] == ordered[asked], numbers[:, place], 0)
        return found


@dataclass
class BigramModel:
    """Where the counts are, and their totals.

    ``pairs_seen`` tells how many pairs were seen one to four times, and
    ``words_after`` how many words follow one to four different ones.
    """

    files: dict[str, list[tuple[int, str, int]]]
    parts: int
    train_tokens: int
    vocabulary: int
    pairs: int
    pairs_seen: list[int]
    words_after: list[int]

    def open(self) -> "Scorer":
        return Scorer(self)


def discounts(seen: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and more, from how many counts are one to four."""
    one, two, three, four = (max(1, n) for n in seen)
    share = one / (one + 2 * two)
    raw = (1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three)
    return np.array([0.0, *[min(k + 0.95, max(0.05, d)) for k, d in enumerate(raw)]])


class Scorer:
    def __init__(self, model: BigramModel):
        self.model = model
        self.words = HashTable(model.files["words"], model.parts, 2)
        self.contexts = HashTable(model.files["contexts"], model.parts, 4)
        self.bigrams = HashTable(model.files["bigrams"], model.parts, 1)
        self.discounts, self.lower_discounts = discounts(model.pairs_seen), discounts(model.words_after)
        ones, twos = model.words_after[:2]
        self.lower_spare = self.lower_discounts[1:] @ [ones, twos, model.vocabulary - ones - twos]

    def probabilities(self, before: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each token after the one before it, and its count in the training texts."""
        count, after = self.words.find(tokens)
        total, ones, twos, others = self.contexts.find(before)
        pair = self.bigrams.find(pair_hash(before, tokens), before)[0]
        pairs, size = max(1, self.model.pairs), self.model.vocabulary
        known = (after - self.lower_discounts[np.minimum(after, 3)]) / pairs
        spare = self.lower_spare / pairs if self.model.pairs else 1.0
        lower = known + spare / (size + 1)
        taken = pair - self.discounts[np.minimum(pair, 3)]
        backoff = np.where(total > 0, self.discounts[1:] @ [ones, twos, others] / np.maximum(total, 1), 1.0)
        return taken / np.maximum(total, 1) + backoff * lower, count

    def score(self, texts: list[bytes]) -> list[np.ndarray]:
        """By text: tokens, known tokens, add-0.1 unigram score and model score."""
        tokens, before, doc = tokens_of(texts)
        likely, count = self.probabilities(before, tokens)
        base = np.log10((count + BASE_ADD) / (self.model.train_tokens + BASE_ADD * (self.model.vocabulary + 1)))
        by_text = lambda values: np.bincount(doc, weights=values, minlength=len(texts))
        return [np.bincount(doc, minlength=len(texts)), by_text(count > 0).astype(np.int64), by_text(base), by_text(np.log10(likely))]


def train_bigrams(docs: DataFrame) -> BigramModel:
    """Count all word pairs of the whole texts; null and empty texts have only an end.

    A pair reaches the shuffle once from each few megabytes of text, so a very
    common word brings no more than its distinct followers together.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = new_work_path(spark, "bigrams")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(0))
            for lo, hi in text_groups(texts, 8 << 20):
                tokens, before, _ = tokens_of(texts[lo:hi])
                _, at, counts = np.unique(pair_hash(before, tokens), return_index=True, return_counts=True)
                order = np.argsort(before[at], kind="stable")
                yield _batch(_packed(parts, "pairs", before[at][order], tokens[at][order], counts[order]))

    def merge_pairs(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        before, token, counts = _unpacked(table)
        order = np.lexsort((token, before))
        before, token, counts = before[order], token[order], counts[order]
        starts = _starts(before, token)
        before, token, counts = before[starts], token[starts], _sums(counts, starts)
        own = _starts(before)
        contexts = [_sums(counts, own), *[_sums(kind.astype(np.int64), own) for kind in (counts == 1, counts == 2, counts > 2)]]
        seen = [int((counts == k).sum()) for k in (1, 2, 3, 4)]
        rows = [(part, "contexts", None, None, None, _store(folder, "contexts", before[own], contexts), [len(own), *seen])]
        keys = pair_hash(before, token)
        order = np.argsort(keys)
        rows.append((part, "bigrams", None, None, None, _store(folder, "bigrams", keys[order], [counts[order]]), [len(keys)]))
        order = np.argsort(token)
        token, counts = token[order], counts[order]
        starts = _starts(token)
        preceding = np.diff(np.append(starts, len(token))).astype(np.uint64)
        rows += _packed(parts, "words", token[starts], preceding, _sums(counts, starts))
        return pa.Table.from_batches([_batch(rows)])

    def merge_words(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        keys, preceding, counts = _unpacked(table)
        order = np.argsort(keys)
        keys = keys[order]
        starts = _starts(keys)
        counts, after = _sums(counts[order], starts), _sums(preceding[order].astype(np.int64), starts)
        path = _store(folder, "words", keys[starts], [counts, after])
        numbers = [len(starts), int(counts.sum()), int(after.sum()), *[int((after == k).sum()) for k in (1, 2, 3, 4)]]
        return pa.Table.from_batches([_batch([(part, "words", None, None, None, path, numbers)])])

    counted = docs.select("text").mapInArrow(count, _PARTS)
    merged = materialize(counted.groupBy("part").applyInArrow(merge_pairs, _PARTS))
    words = materialize(merged.where("path is null").groupBy("part").applyInArrow(merge_words, _PARTS))
    # Three rows for each hash range, with file names and totals.
    rows = merged.where("path is not null").union(words).select("part", "kind", "path", "numbers").collect()
    files = {kind: [(r.part, r.path, r.numbers[0]) for r in rows if r.kind == kind] for kind in ("contexts", "bigrams", "words")}
    total = lambda kind, k: sum(r.numbers[k] for r in rows if r.kind == kind)
    return BigramModel(
        files, parts, total("words", 1), total("words", 0), total("words", 2),
        [total("contexts", k) for k in (1, 2, 3, 4)], [total("words", k) for k in (3, 4, 5, 6)],
    )


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of each whole text under a model of the documents that ``training`` selects.

    ``n_known`` counts the tokens that the training texts contain and
    ``base_score`` is the score of a unigram model that adds 0.1 to each count.
    A null text counts as empty, and without any training text all tokens are
    equally likely. Columns other than doc_id and text are not read.
    """
    model = train_bigrams(docs.where(training))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value.open()
        for batch in batches:
            texts = text_bytes(batch.column(1))
            for lo, hi in text_groups(texts):
                scores = [pa.array(column) for column in scorer.score(texts[lo:hi])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[lo:hi], *scores], names=["doc_id", "n_tokens", "n_known", "base_score", "score"]
                )

    found = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return found.withColumns({
        "train_tokens": F.lit(model.train_tokens).cast("long"),
        "perplexity": F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")),
    })


def score_report(docs: DataFrame) -> DataFrame:
    """Scores of all documents by a model that a tenth of them is kept from."""
    kept_out = held_out(10, 0)
    return score_texts(docs, ~kept_out).select(
        "doc_id", kept_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"
    )
