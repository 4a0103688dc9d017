"""Toxicity scores from a factorization machine over hashed terms.

Each term has a weight and a short vector; the score of a text adds the
weights of its terms and the products of the vectors of every two of them, so
terms that are harmless alone can count together. The sum over pairs is taken
from the sum of the vectors, in time linear in the number of terms.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careweave.llm.document_ids import held_out
from careweave.llm.words import hash_words, text_bytes, text_groups

TERM_BITS = 20
SAMPLE_PER_CLASS = 2500
FACTORS = 4
MIN_DOCUMENTS = 10
STEM_BYTES = (4, 6)
_PUNCTUATION = string.punctuation.encode()
_BYTE_SPACES = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))


def document_terms(texts: list[bytes]) -> list[np.ndarray]:
    """Distinct hashed terms of each text, in lower case and without punctuation.

    Terms are the words and their beginnings of ``STEM_BYTES`` bytes, which
    inflected forms of one word share.
    """
    words = hash_words([text.lower().translate(_BYTE_SPACES) for text in texts], STEM_BYTES)
    shift = np.uint64(64 - TERM_BITS)
    of_text = words.doc.astype(np.int64) << TERM_BITS
    own = np.unique(np.concatenate([of_text | (h >> shift).astype(np.int64) for h in (words.hashes, *words.heads)]))
    bounds = np.searchsorted(own >> TERM_BITS, np.arange(len(texts) + 1))
    own &= (1 << TERM_BITS) - 1
    return [own[bounds[i] : bounds[i + 1]] for i in range(len(texts))]


@dataclass
class FactorizationMachine:
    """Row 0 of both tables stands for terms that the training kept out."""

    rows: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def raw(self, terms: np.ndarray) -> float:
        at = self.rows[terms]
        at = at[at > 0]
        vectors = self.vectors[at]
        pairs = 0.5 * ((vectors.sum(axis=0) ** 2).sum() - (vectors**2).sum())
        return float(self.bias + self.weights[at].sum() + pairs)

    def score(self, terms: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.raw(terms), -30, 30))))


def train(rows: list[tuple[int, np.ndarray]], passes: int = 15, rate: float = 0.3, penalty: float = 1e-3) -> FactorizationMachine:
    """Fit by gradient steps on (label, terms) rows, both classes weighing alike."""
    random = np.random.default_rng(11)
    seen = np.bincount(np.concatenate([t for _, t in rows] or [np.zeros(0, np.int64)]), minlength=1 << TERM_BITS)
    used = np.flatnonzero(seen >= MIN_DOCUMENTS)
    numbers = np.zeros(1 << TERM_BITS, dtype=np.int32)
    numbers[used] = np.arange(1, len(used) + 1)
    weights = np.zeros(len(used) + 1, dtype=np.float32)
    vectors = random.normal(0, 0.01, (len(used) + 1, FACTORS)).astype(np.float32)
    labels = np.array([label for label, _ in rows], dtype=np.float32)
    positive = float(labels.sum())
    if not 0 < positive < len(rows):
        share = (positive + 1) / (len(rows) + 2)
        return FactorizationMachine(numbers, weights, vectors * 0, float(np.log(share / (1 - share))))
    documents = [at[at > 0] for at in (numbers[terms] for _, terms in rows)]
    balance = np.where(labels == 1, len(rows) / (2 * positive), len(rows) / (2 * (len(rows) - positive)))
    bias = 0.0
    for _ in range(passes):
        for batch in np.array_split(random.permutation(len(rows)), max(1, len(rows) // 64)):
            table = np.zeros((len(batch), len(weights)), dtype=np.float32)
            for k, i in enumerate(batch):
                table[k, documents[i]] = 1
            sums = table @ vectors
            raw = bias + table @ weights + 0.5 * ((sums**2).sum(axis=1) - table @ (vectors**2).sum(axis=1))
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[batch]) * balance[batch] / len(batch)
            # Long texts have many terms; their steps are smaller by the root of that number.
            error = (error / np.sqrt(np.maximum(table.sum(axis=1), 1))).astype(np.float32)
            by_term = table.T @ error
            by_vector = table.T @ (error[:, None] * sums) - by_term[:, None] * vectors
            weights -= rate * (by_term + penalty * weights)
            vectors -= rate * (by_vector + penalty * vectors)
            bias -= 0.1 * rate * float(error.sum())
    return FactorizationMachine(numbers, weights, vectors, bias)


def training_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> list[tuple[int, np.ndarray]]:
    """Terms of at most ``per_class`` texts of either label, chosen by a hash of the id."""
    chosen = {}
    for label in (0, 1):
        own = labels.where(F.col("toxic") == label).select("doc_id").distinct()
        for row in own.orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class).collect():
            chosen[row.doc_id] = label
    texts = docs.where(F.col("doc_id").isin(list(chosen))).select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = document_terms(text_bytes(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, type=pa.list_(pa.int64()))], names=["doc_id", "terms"])

    found = texts.mapInArrow(run, "doc_id long, terms array<long>").toArrow().sort_by("doc_id")
    ids, terms = found.column("doc_id").to_pylist(), found.column("terms")
    return [(chosen[i], t.values.to_numpy()) for i, t in zip(ids, terms)]


def score_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to each document.

    The model is fitted on the documents that ``labels`` (columns doc_id, toxic)
    marks, at most ``per_class`` of either label. Scores read nothing
    but the text, and all of it; null and empty texts get the score of a text
    without terms. With labels of one kind only, every text gets their share.
    Columns of the two names are replaced; every other column stays.
    """
    model = train(training_sample(docs, labels, per_class))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    source = docs.select(*[F.col(f"`{c}`") for c in kept])
    at = kept.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, scores = text_bytes(batch.column(at)), []
            for lo, hi in text_groups(texts):
                scores += [shared.value.score(terms) for terms in document_terms(texts[lo:hi])]
            made = pa.array(scores, type=pa.float64())
            predicted = pa.array([int(s >= 0.5) for s in scores], type=pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, made, predicted], names=[*kept, "score", "predicted"])

    schema = source.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema
    return source.mapInArrow(run, schema)


def toxicity_report(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Toxicity of each document; a fifth of them is kept from the training."""
    kept_out = held_out(5, 0)
    known = labels.where(~kept_out).select("doc_id", "toxic")
    return score_toxicity(docs.select("doc_id", "text"), known, per_class).select(
        "doc_id", kept_out.alias("held_out"), "score", "predicted"
    )
