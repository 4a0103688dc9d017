"""Find benchmark passages in documents despite a few edits.

A passage with an error budget of k edits is cut into k + 1 pieces: however
the edits fall, one piece stays whole. All pieces are looked up at once in
each text by an Aho-Corasick automaton, and the text around a hit is compared
with the passage by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careweave.llm.document_ids import with_distinct_ids

EDIT_SHARE = 0.05
BLOCK_CHARS = 4_000_000
MATCH_SCHEMA = "doc_id long, item_id long, distance int, start long, end long"


def normalise(text: str) -> str:
    """Lower case with every run of white space as one space."""
    return " ".join(text.lower().split())


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any part of ``text``, and where that part ends.

    Each column of the distance table is two bit vectors, of the rows where
    the distance rises and where it falls.
    """
    if not pattern:
        return 0, 0
    places: dict[str, int] = {}
    for i, char in enumerate(pattern):
        places[char] = places.get(char, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    rises, falls = full, 0
    score = best = len(pattern)
    end = 0
    for at, char in enumerate(text, 1):
        same = places.get(char, 0)
        diagonal = (((same & rises) + rises) ^ rises) | same | falls
        up, down = falls | (full & ~(diagonal | rises)), rises & diagonal
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        rises, falls = down | (full & ~(diagonal | up)), up & diagonal
        if score < best:
            best, end = score, at
    return best, end


def _same_word(a: str, b: str) -> bool:
    """Whether two neighbouring characters belong to one word of a script that separates words."""
    return all(c.isdigit() or c.upper() != c for c in (a, b))


def splits_a_word(text: str, start: int, end: int) -> bool:
    """Whether a part of a lower-case text starts or ends inside a word."""
    inside = 0 < start < len(text) and _same_word(text[start - 1], text[start])
    return inside or 0 < end < len(text) and _same_word(text[end - 1], text[end])


class PassageIndex:
    """Pieces of a set of passages in one automaton."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        self.items = [(item, text, int(len(text) * edit_share)) for item, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, budget) in enumerate(self.items):
            for k in range(budget + 1):
                start, end = (len(text) * j // (budget + 1) for j in (k, k + 1))
                pieces.setdefault(text[start:end], []).append((number, end))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def search(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Item, distance and span of each passage found, the best place of each."""
        found: dict[int, tuple[int, int, int]] = {}
        tried: dict[int, set[int]] = {}
        for last, places in self.automaton.iter(text):
            for number, piece_end in places:
                item, passage, budget = self.items[number]
                start = last + 1 - piece_end
                if number in found and found[number][0] == 0 or start in tried.setdefault(number, set()):
                    continue
                tried[number].add(start)
                if not budget and splits_a_word(text, start, start + len(passage)):
                    continue
                lo = max(0, start - budget)
                distance, end = best_match(passage, text[lo : start + len(passage) + budget])
                if distance <= budget and (number not in found or distance < found[number][0]):
                    found[number] = (distance, max(lo, lo + end - len(passage)), lo + end)
        for number, (distance, start, end) in found.items():
            yield self.items[number][0], distance, start, end


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE, block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """One row for each document and benchmark item that it holds.

    An item counts as held when part of the document equals it up to
    ``edit_share`` edits a character, ignoring case and the kind of white
    space. An item too short for any edit counts only as whole words: ``no`` is
    not held by ``know``. ``distance``, ``start`` and ``end`` describe its best place in the
    text so normalised. Items are sent to the tasks in blocks of about
    ``block_chars`` characters, each block meeting all documents, so what is
    broadcast does not grow with the benchmark. Null or blank items and texts
    match nothing; repeated rows of the benchmark count once. Each row of a
    repeated or missing doc_id reports its own matches.
    """
    items = benchmark.where(F.trim("text") != "").select(F.col("item_id").cast("long"), "text").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    spark, found = docs.sparkSession, []
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        passages = [(row.item_id, clean) for row in own if (clean := normalise(row.text))]
        if not passages:
            continue
        shared = spark.sparkContext.broadcast(passages)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = PassageIndex(shared.value, edit_share)
            for batch in batches:
                rows = [
                    (doc, *match)
                    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for match in index.search(normalise(text.as_py()))
                ]
                columns = list(zip(*rows)) or [[]] * 5
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=k) for c, k in zip(columns, kinds)],
                    names=["doc_id", "item_id", "distance", "start", "end"],
                )

        found.append(texts.mapInArrow(run, MATCH_SCHEMA))
    if not found:
        return spark.createDataFrame([], MATCH_SCHEMA)
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Rows are judged one by one, whether or not their doc_id repeats or is null.
    """

    def clean(rows: DataFrame) -> DataFrame:
        held = benchmark_matches(rows, benchmark, edit_share).select("doc_id").distinct()
        return rows.join(held, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in rows.columns])

    return with_distinct_ids(docs, clean)
