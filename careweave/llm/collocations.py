"""Phrases whose words occur together more often than apart.

The words of a piece of text are a walk through a weighted de Bruijn graph: its
edges are the longest phrases counted, its nodes their overlaps. Each block of
text counts only the edges. The count of a shorter phrase is the flow through
its node, plus the pieces that end there. Blocks send those counts as packed
arrays, one for each hash range, so a phrase reaches its range once a block
however often it occurs.

A phrase that goes on in one way at least half of the time lies on a path
without a real branch; it is compacted into the longer phrase.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careweave.llm.words import U64, grouped_texts, hash_words, mix, part_of, sequence_hashes, text_parts
from careweave.session import materialize

BLOCK_BYTES = 4 << 20
_PART_BYTES = 16 << 20
NO_LANGUAGE = "und"
# Size of the filter for frequent phrases, as powers of two: 64 bits for each, within 128 KB and 64 MB.
_FILTER_BITS = (20, 29)
_PAGE_BITS = 18
_PIECES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)


class TextBlock:
    """Phrases of some texts by their first word; ids tell languages apart."""

    def __init__(self, texts: list[bytes], languages: list[str], longest: int):
        texts = [text.translate(_PIECES) for text in texts]
        self.text, self.languages, self.longest = b"\n".join(texts), languages, longest
        self.words = hash_words(texts)
        names, number = np.unique(np.array(languages, dtype=object), return_inverse=True)
        own = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest()) for n in names], dtype=U64)
        self.language = own[number]
        breaks = np.flatnonzero(np.frombuffer(self.text, dtype=np.uint8) == 10)
        self.piece = np.searchsorted(breaks, self.words.starts).astype(np.int32)
        # Tells the block from others wherever it is read again.
        self.mark = int.from_bytes(hashlib.blake2b(self.text, digest_size=8).digest())
        self.word_ids = mix(self.words.hashes + self.language[self.words.doc])

    def ids(self, length: int, places: np.ndarray) -> np.ndarray:
        """Ids of the phrases of so many words that begin at the places; length 0 gives the language."""
        return sequence_hashes(self.word_ids, length)[places] if length else self.language[self.words.doc[places]]

    def whole(self, length: int) -> np.ndarray:
        """Which runs of ``length`` words lie within one piece, by first word."""
        n = max(0, len(self.piece) - length + 1)
        return self.piece[:n] == self.piece[len(self.piece) - n :]

    def counts(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(length, ids, counts, a place of each) of all phrases, the longest first, down to the languages."""
        places, flow = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for length in range(self.longest, -1, -1):
            if length:
                whole = self.whole(length)
                longer = self.whole(length + 1) if length < self.longest else np.zeros(0, dtype=bool)
                ends = np.flatnonzero(whole & ~np.append(longer, np.zeros(len(whole) - len(longer), dtype=bool)))
                places, flow = np.append(places, ends), np.append(flow, np.ones(len(ends), dtype=np.int64))
            ids = self.ids(length, places)
            order = np.argsort(ids)
            ids, places, flow = ids[order], places[order], flow[order]
            first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else np.zeros(0, dtype=np.int64)
            ids, places = ids[first], places[first]
            flow = np.add.reduceat(flow, first) if len(first) else flow
            yield length, ids, flow, places

    def phrase(self, place: int, length: int) -> str:
        spans = zip(self.words.starts[place : place + length], self.words.ends[place : place + length])
        return b" ".join(self.text[a:b] for a, b in spans).decode()


def _blocks(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[TextBlock]:
    for batch in batches:
        languages = batch.column(1).to_pylist()
        for lo, hi, texts in grouped_texts(batch.column(0), BLOCK_BYTES):
            yield TextBlock(texts, languages[lo:hi], longest)


def frequent_phrases(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """(id, length, n, mark) of all phrases that occur ``least`` times or more; length 0 stands for a language.

    ``mark`` tells a block of text that holds the phrase.
    """
    parts = text_parts(texts, _PART_BYTES)
    names = ["part", "length", "mark", "ids", "counts"]
    kinds = [pa.int32(), pa.int32(), pa.uint64(), pa.binary(), pa.binary()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, longest):
            for length, ids, counts, _ in block.counts():
                # Most phrases occur once in a block; those need no count.
                for rows in (np.flatnonzero(counts == 1), np.flatnonzero(counts > 1)):
                    own, numbers = ids[rows], counts[rows].astype(np.uint32)
                    cuts = np.searchsorted(part_of(own, parts), np.arange(parts + 1))
                    spans = [(p, a, b) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
                    columns = [
                        [p for p, _, _ in spans], [length] * len(spans), [block.mark] * len(spans),
                        [own[a:b].tobytes() for _, a, b in spans],
                        [None if numbers[a] == 1 else numbers[a:b].tobytes() for _, a, b in spans],
                    ]
                    columns = [pa.array(c, type=t) for c, t in zip(columns, kinds)]
                    columns[2] = columns[2].view(pa.int64())
                    yield pa.RecordBatch.from_arrays(columns, names=names)

    def add(table: pa.Table) -> pa.Table:
        own, numbers = table.column("ids").to_pylist(), table.column("counts").to_pylist()
        ids = np.frombuffer(b"".join(own), dtype=U64)
        counts = np.concatenate([
            np.ones(len(a) // 8, dtype=np.int64) if b is None else np.frombuffer(b, dtype=np.uint32).astype(np.int64)
            for a, b in zip(own, numbers)
        ])
        ends = np.cumsum([len(a) // 8 for a in own])
        order = np.argsort(ids)
        ids, counts = ids[order], counts[order]
        first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        total = np.add.reduceat(counts, first)
        often = total >= least
        length = np.full(often.sum(), table.column("length")[0].as_py(), dtype=np.int32)
        marks = table.column("mark").to_numpy()[np.searchsorted(ends, order[first][often], side="right")]
        return pa.table({"id": ids[first][often].view(np.int64), "length": length, "n": total[often], "mark": marks})

    packed = texts.mapInArrow(count, "part int, length int, mark long, ids binary, counts binary")
    return packed.groupBy("part", "length").applyInArrow(add, "id long, length int, n long, mark long")


class PhraseFilter:
    """A Bloom filter of two bits a phrase, in a table of bounded size."""

    def __init__(self, keys: DataFrame):
        self.bits = min(max(_FILTER_BITS[0], (64 * keys.count()).bit_length()), _FILTER_BITS[1])
        slots = F.array(F.shiftrightunsigned("key", 64 - self.bits), F.col("key").bitwiseAND(F.lit((1 << self.bits) - 1)))

        def fill(table: pa.Table) -> pa.Table:
            page = np.zeros(1 << _PAGE_BITS, dtype=np.uint8)
            slot = table.column("slot").to_numpy()
            page[slot & (len(page) - 1)] = 1
            return pa.table({"page": [slot[0] >> _PAGE_BITS], "bits": [np.packbits(page).tobytes()]})

        paged = keys.select(F.explode(slots).alias("slot")).withColumn("page", F.shiftright("slot", _PAGE_BITS))
        self.table = np.zeros((1 << (self.bits - _PAGE_BITS), 1 << (_PAGE_BITS - 3)), dtype=np.uint8)
        for row in paged.groupBy("page").applyInArrow(fill, "page long, bits binary").toLocalIterator():
            self.table[row.page] = np.frombuffer(row.bits, dtype=np.uint8)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        found, table = np.ones(len(keys), dtype=bool), self.table.reshape(-1)
        for slot in (keys >> U64(64 - self.bits), keys & U64((1 << self.bits) - 1)):
            found &= (table[slot >> U64(3)] >> (U64(7) - (slot & U64(7))).astype(np.uint8)) & 1 == 1
        return found


def _named_phrases(texts: DataFrame, phrases: DataFrame, longest: int, marked: bool) -> DataFrame:
    """Language, words and the ids of the parts of each of the phrases.

    Where ``marked``, only the block of a phrase's mark names it, so that
    phrases found everywhere are not sent from everywhere.
    """
    key = F.col("id").bitwiseXOR(F.col("mark")) if marked else F.col("id")
    shared = texts.sparkSession.sparkContext.broadcast(PhraseFilter(phrases.select(key.alias("key"))))
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, longest):
            for length, ids, _, places in block.counts():
                if length < 2:
                    continue
                hit = shared.value.holds(ids ^ U64(block.mark) if marked else ids)
                ids, places = ids[hit], places[hit]
                left = np.stack([block.ids(k, places) for k in range(1, length)], axis=1).view(np.int64)
                right = np.stack([block.ids(length - k, places + k) for k in range(1, length)], axis=1).view(np.int64)
                columns = [
                    ids.view(np.int64), [block.phrase(at, length) for at in places],
                    [block.languages[d] for d in block.words.doc[places]], block.ids(0, places).view(np.int64),
                    list(left), list(right),
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=t) for c, t in zip(columns, kinds)], names=["id", "phrase", "lang", "lang_id", "left", "right"]
                )

    schema = "id long, phrase string, lang string, lang_id long, left array<long>, right array<long>"
    return texts.mapInArrow(name, schema).join(phrases.select("id", F.col("n").alias("a")), "id").dropDuplicates(["id"])


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """The best phrases of two to ``longest`` words of each language.

    Texts count in lower case (A-Z); phrases lie within the pieces between
    ``.,;:!?`` and line breaks. A phrase that occurs ``a`` times, ``least`` or
    more, is cut in two where ``a * a / (l * r)`` is lowest, ``l`` and ``r`` being
    the counts of its halves; ``score`` is a million times that, rounded down. A phrase
    goes when a longer one that holds it is ``inside_percent`` per cent as
    frequent or more. Returns lang, rank, phrase, a, l, r, n (all words of the
    language) and score, the first ``top`` of each language by score, count
    and phrase.

    Null and empty texts have no words, a null language is ``und``, and
    repeated rows count each time. Whole texts are read, in blocks. An empty
    table gives no rows; other columns are ignored. Words and phrases are told
    apart by 64-bit hashes.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    frequent = materialize(frequent_phrases(texts, longest, least))
    candidates = frequent.where("length > 1")
    phrases = materialize(_named_phrases(texts, candidates, longest, marked=True))
    # Blocks are the same each time a stored table is read; should they differ, any block names what is left.
    unnamed = candidates.join(phrases, "id", "left_anti")
    if not unnamed.isEmpty():
        phrases = materialize(phrases.union(_named_phrases(texts, materialize(unnamed), longest, marked=False)))
    inner = F.explode(F.array(F.element_at("left", -1), F.element_at("right", 1)))
    around = phrases.select(inner.alias("id"), F.col("a").alias("longer")).groupBy("id").agg(F.max("longer").alias("longer"))
    compacted = phrases.join(around, "id", "left").where(F.expr(f"coalesce(100 * longer < {inside_percent} * a, true)"))
    counts = frequent.select("id", "n")
    cuts = compacted.select("id", "a", F.posexplode(F.arrays_zip("left", "right")).alias("cut", "half")).select(
        "id", "a", "cut", F.col("half.left").alias("left"), F.col("half.right").alias("right")
    )
    sized = cuts.join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right")
    # Sixteen digits each: the products need up to 38, which decimals hold exactly.
    score = F.expr("(cast(a as decimal(16,0)) * cast(a as decimal(15,0)) * 1000000) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    lowest = sized.withColumn("score", score).groupBy("id").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    rows = compacted.join(lowest, "id").join(frequent.where("length = 0").select(F.col("id").alias("lang_id"), "n"), "lang_id")
    order = [F.desc("best.score"), F.desc("a"), F.asc("phrase")]
    # Ranked within shares of each language first, so that no task sorts all phrases of one.
    share = Window.partitionBy("lang", F.pmod("id", F.lit(64))).orderBy(*order)
    firsts = rows.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = firsts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")
