"""Language identification from character n-grams.

A sparse multinomial logistic regression over hashed, TF-IDF weighted n-grams
of one to three characters, trained with the follow-the-regularised-leader
rule and an elastic-net penalty. A temperature fitted on rows kept out of the
training turns its scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careweave.llm.document_ids import held_out

BUCKETS = 1 << 15
SAMPLE_PER_LANGUAGE = 600
UNDETERMINED = "und"
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


def has_letter(text: str) -> bool:
    """Whether any character is a letter; fractions, superscripts and circled numbers are not."""
    return any(map(str.isalpha, text))


def ngram_buckets(text: str) -> np.ndarray:
    """Hash bucket of every n-gram of one to three characters, lower case."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    shift, parts = np.uint32(17), []
    for n in (1, 2, 3):
        code = np.full(len(chars) - n + 1, n, dtype=np.uint32)
        for k in range(n):
            code = (code ^ chars[k : len(chars) - n + 1 + k]) * _FACTORS[k]
            code ^= code >> np.uint32(15)
        parts.append((code * _FACTORS[0]) >> shift)
    return np.concatenate(parts)


@dataclass
class LanguageModel:
    """Weights by bucket and language with the idf factored in, biases and temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def probabilities(self, text: str) -> np.ndarray:
        total, count = np.zeros(len(self.languages)), 0
        for start in range(0, max(1, len(text)), 1 << 18):
            buckets = ngram_buckets(text[start : start + (1 << 18)])
            total += self.weights[buckets].sum(axis=0, dtype=np.float64)
            count += len(buckets)
        return _softmax((total / count + self.bias) / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not has_letter(text):
            return UNDETERMINED, 0.0
        found = self.probabilities(text)
        best = int(found.argmax())
        return self.languages[best], float(min(1.0, found[best]))


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(
    rows: list[tuple[str, str]], l1: float = 0.02, l2: float = 0.05, alpha: float = 0.5, beta: float = 1.0, passes: int = 3,
) -> LanguageModel:
    """Fit the model on (language, text) rows; every fifth row only fits the temperature."""
    languages = sorted({language for language, _ in rows})
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1), np.float32), np.zeros(1), 1.0)
    number = {language: i for i, language in enumerate(languages)}
    order = np.random.default_rng(7).permutation(len(rows))
    documents, seen = [], np.zeros(BUCKETS)
    for i in order:
        buckets, counts = np.unique(ngram_buckets(rows[i][1]), return_counts=True)
        documents.append((number[rows[i][0]], buckets, counts / counts.sum()))
        seen[buckets] += 1
    idf = np.log((1 + len(documents)) / (1 + seen)) + 1
    scale = 30.0
    size = len(languages)
    lead, squares = np.zeros((BUCKETS + 1, size)), np.zeros((BUCKETS + 1, size))

    def leader(at: np.ndarray) -> np.ndarray:
        z = lead[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((beta + np.sqrt(squares[at])) / alpha + l2)

    kept = [d for k, d in enumerate(documents) if k % 5 or len(documents) < 10]
    for _ in range(passes):
        for label, buckets, share in kept:
            at = np.append(buckets, BUCKETS)
            value = np.append(share * idf[buckets] * scale, 1.0)[:, None]
            weights = leader(at)
            error = _softmax((value * weights).sum(axis=0))
            error[label] -= 1
            gradient = value * error
            grown = squares[at] + gradient**2
            lead[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) * alpha**-1 * weights
            squares[at] = grown
    every = leader(np.arange(BUCKETS + 1))
    weights, bias = every[:-1] * idf[:, None] * scale, every[-1]
    checks = documents[::5]
    scores = np.array([(weights[b] * share[:, None]).sum(axis=0) + bias for _, b, share in checks])
    labels = np.array([label for label, _, _ in checks])
    choices = np.geomspace(0.05, 20, 61)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return LanguageModel(languages, weights.astype(np.float32), bias, float(choices[int(np.argmin(loss))]))


def training_sample(docs: DataFrame, per_language: int) -> list[tuple[str, str]]:
    """At most ``per_language`` whole texts of each language, chosen by a hash of the id."""
    ranked = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        docs.where("lang is not null").select("doc_id", "lang")
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= per_language)
        .select("doc_id")
    )
    ids = [row.doc_id for row in chosen.collect()]
    texts = docs.where(F.col("doc_id").isin(ids) & F.col("text").isNotNull() & F.col("lang").isNotNull())
    rows = [(row.lang, row.text) for row in texts.select("doc_id", "lang", "text").collect()]
    return sorted((lang, text) for lang, text in rows if has_letter(text))


def identify_languages(docs: DataFrame, labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the predicted language and its probability.

    The model is fitted on ``labelled`` (columns doc_id, text, lang), of which
    at most ``per_language`` rows a language are used; predictions read
    nothing but the text, and all of it. Texts that are null or hold no letter
    get ``und`` and 0. Without any labelled row every text gets ``und``.
    Columns of those two names are replaced; every other column stays.
    """
    model = train(training_sample(labelled, per_language))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    source = docs.select(*[F.col(f"`{c}`") for c in kept])
    at = kept.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(at)]
            names = pa.array([name for name, _ in found], type=pa.string())
            scores = pa.array([score for _, score in found], type=pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, names, scores], names=[*kept, "lang_pred", "score"])

    schema = source.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return source.mapInArrow(run, schema)


def language_report(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Predicted language of each document; a quarter of them is kept from the training."""
    kept_out = held_out(4, 2)
    plain = docs.select("doc_id", "text")
    labelled = docs.where(~kept_out).select("doc_id", "text", "lang")
    return identify_languages(plain, labelled, per_language).select(
        "doc_id", kept_out.alias("held_out"), "lang_pred", "score"
    )
