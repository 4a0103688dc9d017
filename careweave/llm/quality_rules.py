"""Document quality by weak supervision.

Simple rules vote that a text is good or bad, or abstain. Expectation
maximisation over the counts of the vote patterns estimates how often each
rule is right, without any labels, and a document is kept when its posterior
probability of being good is at least one half. Everything that touches texts
is a built-in Spark expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careweave.session import materialize

WORD_GAP = r"[\x20\x09-\x0D]+"
GAP_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks")


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it in ``body``."""
    return F.transform(F.array(value), body)[0]


def without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that occurs again in the same array."""

    def covered(starts: Column) -> Column:
        new = F.transform(
            starts, lambda at, k: F.least(F.lit(window), F.coalesce(F.get(starts, k + 1) - at, F.lit(window)))
        )
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    def repeats(ordered: Column) -> Column:
        same = lambda run, k: F.coalesce(F.get(ordered, k)["hash"] == run["hash"], F.lit(False))
        again = F.filter(ordered, lambda run, k: same(run, k - 1) | same(run, k + 1))
        return bind(F.sort_array(F.transform(again, lambda run: run["at"])), covered)

    def counted(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, at: F.struct(h.alias("hash"), at.alias("at")))
        distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(distinct, F.lit(0)).otherwise(bind(F.sort_array(placed), repeats))

    runs = F.transform(
        F.sequence(F.lit(1), F.size(words) - window + 1), lambda at: F.xxhash64(F.slice(words, at, window))
    )
    return F.when(F.size(words) <= window, F.lit(0)).otherwise(bind(runs, counted))


def text_statistics(docs: DataFrame) -> DataFrame:
    """One row of counts for each document; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.trim(text, F.lit(GAP_CHARS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_GAP))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(GAP_CHARS)) != "")
    counts = bind(words, lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    by_line = bind(lines, lambda a: F.struct(F.size(a).alias("n_lines"), (F.size(a) - F.size(F.array_distinct(a))).alias("n_dup_lines")))
    found = docs.select(
        "doc_id", counts.alias("w"), by_line.alias("l"),
        without(text, GAP_CHARS).alias("word_chars"),
        (F.length(text) - without(text, SYMBOLS)).alias("n_symbols"),
        (F.length(text) - without(text, "!?")).alias("n_marks"),
    )
    return found.select("doc_id", "w.*", "l.*", "word_chars", "n_symbols", "n_marks").select(
        "doc_id", *[F.col(name).cast("long") for name in STATISTICS]
    )


def _vote(good: Column, bad: Column) -> Column:
    """1 for good, 0 for bad, null for abstaining."""
    return F.when(bad, F.lit(0)).when(good, F.lit(1))


def votes() -> dict[str, Column]:
    """The rules, over the columns of :func:`text_statistics`."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    share = lambda name: F.col(name) / words
    return {
        "long_enough": _vote(F.col("n_words") >= 50, F.col("n_words") < 20),
        "few_symbols": _vote(share("n_symbols") < 0.02, share("n_symbols") > 0.1),
        "few_marks": _vote(share("n_marks") < 0.05, share("n_marks") > 0.2),
        "own_lines": _vote((F.col("n_dup_lines") == 0) & (F.col("n_lines") > 2), F.col("n_dup_lines") * 10 > F.col("n_lines") * 3),
        "own_runs": _vote(F.col("n_repeat_words") == 0, share("n_repeat_words") > 0.2),
        "word_length": _vote(share("word_chars").between(3, 9), ~share("word_chars").between(2, 14)),
    }


def estimate_accuracies(patterns: list[tuple[tuple[int | None, ...], int]], rounds: int = 50) -> tuple[float, list[float]]:
    """Share of good documents and accuracy of each rule, from counts of vote patterns."""
    size = len(patterns[0][0]) if patterns else 0
    prior, right = 0.8, [0.8] * size
    for _ in range(rounds):
        good_all = total = 0.0
        hits, cast = [1.6] * size, [2.0] * size
        for pattern, count in patterns:
            good = posterior(pattern, prior, right)
            good_all, total = good_all + good * count, total + count
            for j, vote in enumerate(pattern):
                if vote is not None:
                    hits[j] += count * (good if vote else 1 - good)
                    cast[j] += count
        prior = min(0.98, max(0.5, (good_all + 8) / (total + 10)))
        right = [min(0.98, max(0.55, h / c)) for h, c in zip(hits, cast)]
    return prior, right


def posterior(pattern: tuple[int | None, ...], prior: float, right: list[float]) -> float:
    """Probability that a document with these votes is good."""
    odds = math.log(prior / (1 - prior))
    for vote, accuracy in zip(pattern, right):
        if vote is not None:
            odds += (1 if vote else -1) * math.log(accuracy / (1 - accuracy))
    return 1 / (1 + math.exp(-odds))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts, base test, posterior quality and verdict of each document.

    ``base_failed`` marks texts of under 20 words or with over 30 % of their
    words in repeated runs; ``kept`` is false for those and otherwise says
    whether ``quality``, the posterior, is at least one half. Null and empty
    texts have no words and fail. Repeated rows stay; columns other than
    doc_id and text are not read. The counts are written once to the shared
    checkpoint folder, as both the estimate and the result use them.
    """
    counted = materialize(text_statistics(docs))
    rules = votes()
    names = list(rules)
    # At most 3 ** len(rules) rows, whatever the number of documents.
    found = counted.select(*[vote.alias(name) for name, vote in rules.items()]).groupBy(*names).count().collect()
    prior, right = estimate_accuracies([(tuple(row[name] for name in names), row["count"]) for row in found])
    odds = F.lit(math.log(prior / (1 - prior)))
    for (_, vote), accuracy in zip(rules.items(), right):
        odds = odds + F.coalesce((2 * vote - 1) * math.log(accuracy / (1 - accuracy)), F.lit(0.0))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (odds >= 0)).alias("kept"), (1 / (1 + F.exp(-odds))).alias("quality"),
    )
