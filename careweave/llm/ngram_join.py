"""Group documents whose sets of word shingles nearly agree.

Similar documents meet in cells (see ``shingle_sets``). Within a cell a
T-occurrence search finds them: of the inverted lists of a document's
shingles, the short ones are merged and counted, and only documents that could
still reach the required overlap are looked up in the long ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careweave.llm.document_ids import with_distinct_ids
from careweave.llm.shingle_sets import CellIndex, DividedTexts, connected_components, search_similar, shingle_counts, shingle_sets
from careweave.llm.words import hash_words

CELL_ITEMS = 4000


def groups_in_cell(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first one that it is linked with, directly or not."""
    index = CellIndex(sets)
    leader = np.arange(index.n)

    def top(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return int(i)

    for query in range(index.n):
        tokens, size = index.sets[query], int(index.sizes[query])
        if not size:
            continue
        required = -(-percent * size // 100)
        by_length = tokens[np.argsort(index.lengths[tokens], kind="stable")]
        short = size - required + 1
        merged, seen = np.unique(index.postings(by_length[:short]), return_counts=True)
        near = (merged < query) & (100 * np.minimum(index.sizes[merged], size) >= percent * np.maximum(index.sizes[merged], size))
        own = top(query)
        near &= np.array([top(int(i)) != own if ok else False for i, ok in zip(merged, near)], dtype=bool)
        merged, seen = merged[near], seen[near]
        if not len(merged):
            continue
        overlap = seen + index.count_held(by_length[short:], merged)
        union = size + index.sizes[merged] - overlap
        for other in merged[100 * overlap >= percent * union]:
            a, b = top(query), top(int(other))
            leader[max(a, b)] = min(a, b)
    return np.array([top(i) for i in range(index.n)], dtype=np.int64)


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the least doc_id reachable over similar documents.

    Two documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles (A-Z in lower case) is at least ``percent`` in a
    hundred. A shorter text is one shingle; null and blank texts have none and
    stay alone. Equal sets are joined first and searched once, so copies cost
    no pairs. Rows that share a doc_id, or have none, are documents of their
    own; a component without any id has a null component_id.
    """
    return with_distinct_ids(
        docs.select("doc_id", "text"), lambda texts: _similar_documents(texts, words, percent), ("doc_id", "component_id")
    )


def _similar_documents(docs: DataFrame, words: int, percent: int) -> DataFrame:
    common = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, words))

    def divide(texts: list[bytes]) -> DividedTexts:
        found = hash_words([text.lower() for text in texts])
        sets = shingle_sets(found.hashes, found.doc, len(texts), words, common.value)
        return DividedTexts(sets, np.arange(len(texts)), np.zeros(len(texts), dtype=np.int32))

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        sets = [s.values.to_numpy().view(np.uint64) for s in table.column("tokens").combine_chunks()]
        ids = table.column("doc_id").to_numpy()
        first = ids[groups_in_cell(sets, percent)]
        linked = first != ids
        return pa.table({"a": ids[linked], "b": first[linked]})

    members, links = search_similar(docs, divide, 1, percent / 100, CELL_ITEMS, search, "a long, b long")
    groups = connected_components(links).toDF("doc_id", "component_id")
    named = members.where("first").join(groups, "doc_id", "left").select("item", F.coalesce("component_id", "doc_id").alias("component_id"))
    found = members.join(named, "item").select("doc_id", "size", "component_id")
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("size", F.lit(0)).cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The document with the least doc_id of each group of similar ones, with all columns.

    Of rows that share that doc_id, or of a group without any, the one with
    the least text stays. Null and blank texts are similar to nothing and stay.
    """

    def first_ones(rows: DataFrame) -> DataFrame:
        groups = _similar_documents(rows, words, percent)
        return rows.join(groups.where("component_id = doc_id").select("doc_id"), "doc_id", "left_semi").select(*_all(rows))

    return with_distinct_ids(docs, first_ones)


def _all(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns]
