"""Remove lines that nearly repeat an earlier line, within or across documents.

An exact set-similarity join over lines. The tokens of a line are its distinct
words, the rarest first. Similar
lines meet in cells by their first tokens (see ``shingle_sets``); there the
prefix, length and positional filters leave few candidates, whose Jaccard
similarity is computed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careweave.llm.document_ids import with_distinct_ids
from careweave.llm.quality_rules import bind
from careweave.llm.shingle_sets import CellIndex, DividedTexts, search_similar, shingle_counts, shingle_sets
from careweave.llm.words import hash_words

PERCENT = 80
LEAST_TOKENS = 1
# Below this similarity two lines may share no neighbouring tokens.
NEIGHBOURS_FROM = 75
CELL_LINES = 20_000


def line_sets(texts: list[bytes], common: np.ndarray) -> DividedTexts:
    """Token sets of all lines of the texts."""
    words = hash_words([text.lower() for text in texts])
    breaks = np.flatnonzero(np.frombuffer(b"\n".join(texts), dtype=np.uint8) == 10)
    n_lines = len(breaks) + 1
    words_before = np.append(np.searchsorted(words.starts, breaks), len(words.starts))
    line = np.repeat(np.arange(n_lines), np.diff(words_before, prepend=0))
    begins = np.cumsum([0, *[len(text) + 1 for text in texts[:-1]]])
    first = np.searchsorted(breaks, begins)
    text = np.repeat(np.arange(len(texts)), np.diff(first, append=n_lines))
    return DividedTexts(shingle_sets(words.hashes, line, n_lines, 1, common), text, np.arange(n_lines) - first[text])


def earlier_matches(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set whether one before it in the list is similar."""
    index = CellIndex(sets)
    share = percent / 100
    ordered = [tokens[np.lexsort((tokens, index.lengths[tokens]))] for tokens in index.sets]
    required = np.ceil(share * index.sizes - 1e-9).astype(np.int64)
    reach = np.where(index.sizes > 0, index.sizes - required + 1, 0)
    item = np.repeat(np.arange(index.n), reach)
    place = np.arange(reach.sum()) - np.repeat(np.cumsum(reach) - reach, reach)
    token = np.concatenate([tokens[:n] for tokens, n in zip(ordered, reach)]) if index.n else np.zeros(0, np.int64)
    order = np.lexsort((item, token))
    token, item, place = token[order], item[order], place[order]
    found = np.zeros(index.n, dtype=bool)
    for query in range(index.n):
        own, size = ordered[query][: reach[query]], index.sizes[query]
        lo, hi = np.searchsorted(token, own, "left"), np.searchsorted(token, own, "right")
        lengths = hi - lo
        at = np.repeat(lo - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        other, theirs, ours = item[at], place[at], np.repeat(np.arange(len(own)), lengths)
        sizes = index.sizes[other]
        needed = np.ceil(percent * (size + sizes) / (100 + percent) - 1e-9)
        possible = np.minimum(ours, theirs) + 1 + np.minimum(size - ours, sizes - theirs) - 1
        near = (other < query) & (np.minimum(size, sizes) >= share * np.maximum(size, sizes) - 1e-9) & (possible >= needed)
        candidates = np.unique(other[near])
        if len(candidates):
            overlap = index.count_held(ordered[query], candidates)
            found[query] = (100 * overlap >= percent * (size + index.sizes[candidates] - overlap)).any()
    return found


def repeated_lines(docs: DataFrame, percent: int = PERCENT, least_tokens: int = LEAST_TOKENS) -> DataFrame:
    """(doc_id, line) of each line, counted from 0, that nearly repeats an earlier one.

    Lines are in order of doc_id and then of place; a line goes when the token
    set of any earlier line has a Jaccard similarity of ``percent`` in a
    hundred or more with its own, whether or not that line goes as well. Lines
    with fewer than ``least_tokens`` distinct tokens always stay; by default
    these are the lines without words. Rows that share a doc_id, or have none and come
    last, are documents of their own in the order of their texts.
    """
    return with_distinct_ids(docs.select("doc_id", "text"), lambda texts: _repeated_lines(texts, percent, least_tokens))


def _repeated_lines(docs: DataFrame, percent: int, least_tokens: int) -> DataFrame:
    common = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, 1))

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("place", "ascending")])
        sets = [s.values.to_numpy().view(np.uint64) for s in table.column("tokens").combine_chunks()]
        return table.select(["doc_id", "place"]).filter(pa.array(earlier_matches(sets, percent)))

    members, near = search_similar(
        docs, lambda texts: line_sets(texts, common.value), least_tokens, percent / 100, CELL_LINES, search, "doc_id long, place int",
        neighbours=percent >= NEIGHBOURS_FROM,
    )
    # Only the first of equal lines was searched; the others repeat it in any case.
    copies = members.where("not first").select("doc_id", "place")
    return copies.union(near.distinct()).toDF("doc_id", "line")


def without_repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents with all their columns, their texts without repeated lines.

    A text of which nothing is left becomes empty; its document stays.
    Repeated and missing ids are treated as in :func:`repeated_lines`.
    """
    return with_distinct_ids(docs, lambda rows: _without_repeated_lines(rows, percent))


def _without_repeated_lines(docs: DataFrame, percent: int) -> DataFrame:
    gone = _repeated_lines(docs, percent, LEAST_TOKENS).groupBy("doc_id").agg(F.collect_list("line").alias("__gone_lines"))

    def kept_lines(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "__gone_lines")
        return F.array_join(F.transform(places, lambda at: F.get(lines, at)), "\n")

    kept = bind(F.split("text", "\n"), kept_lines)
    joined = docs.join(gone, "doc_id", "left")
    text = F.when(F.col("__gone_lines").isNull(), F.col("text")).otherwise(kept)
    return joined.withColumn("text", text).select(*[F.col(f"`{c}`") for c in docs.columns])
