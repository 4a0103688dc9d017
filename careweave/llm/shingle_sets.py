"""Sets of word shingles in order of rarity, and the cells in which similar sets meet.

For a similarity join all sets follow one order, the rarest shingles first.
Two sets with a Jaccard similarity of at least t then share k of their first
``n - ceil(t * n) + k`` shingles (or pairs of them, see ``KeyRule``). Sets that are connected through such shared
beginnings form a cell; similar sets are always in the same one.

Sets and first shingles travel as packed arrays, one row for each hash range
and few megabytes of text, so that Spark shuffles bytes, not a row a shingle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careweave.llm.words import U64, grouped_texts, hash_words, mix, part_of, sequence_hashes, text_parts
from careweave.session import materialize

SHORT_LIST = 32
# Links that one task joins to components (16 MB); with more, all tasks work on them.
ONE_TASK_LINKS = 1_000_000
_SLOT_BITS, _PAGE_BITS = 22, 16
_PART_BYTES = 8 << 20
_RARITY_SHIFT, _RARITY_BITS = np.uint64(58), np.uint64(6)


@dataclass(frozen=True)
class KeyRule:
    """Which keys of its beginning a set is searched by, and how many of them similar sets share.

    The keys are the shingles or, for ``neighbours``, each two that follow one another
    in the order of rarity. Two sets of sizes a and b with an overlap of o
    share 3 * o - a - b - 1 such neighbours at least, as each shingle that only one of
    them has parts one pair. Neighbours suit sets of single words, of which
    many are common by themselves. Methods of one size also take columns.
    """

    similarity: float
    neighbours: bool = False

    def of_all(self, size):
        """Least number of keys, of all, that a set shares with any similar one; to be rounded up."""
        return ((2 * self.similarity - 1) * size - 1 if self.neighbours else self.similarity * size) - 1e-9

    def may_fit(self, size, sketch, other_size, other_sketch) -> np.ndarray:
        """False for sets that are not similar by their sizes and sketches (see :meth:`ShingleSets.sketches`)."""
        unshared = (1 - self.similarity) / (1 + self.similarity) * (size + other_size) + 1e-6
        near = np.minimum(size, other_size) >= self.similarity * np.maximum(size, other_size) - 1e-9
        return near & (np.bitwise_count(sketch ^ other_sketch) <= unshared)

    def of_first(self, size):
        """Least number of keys that two similar sets share among their first ones, by the smaller size."""
        first, step = (1, 30) if self.neighbours else (3, 50)
        return first + (size - size % step) / step


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How common shingles are, as a table of fixed size (4 MB) by their hash.

    All texts are counted. Each few megabytes of text report the shingles that
    they have twice or more; a place in the table has the logarithm of the
    highest count of its shingles. The table only orders
    shingles, so it cannot change which sets are found similar.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts in grouped_texts(batch.column(0), 8 << 20):
                words = hash_words([t.lower() for t in texts]).hashes
                shingles, counts = np.unique(sequence_hashes(words, size), return_counts=True)
                often = counts > 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingles[often].view(np.int64)), pa.array(counts[often])], names=["shingle", "n"]
                )

    def fill(table: pa.Table) -> pa.Table:
        page = np.zeros(1 << _PAGE_BITS, dtype=np.uint8)
        slot = table.column("slot").to_numpy()
        page[slot & (len(page) - 1)] = table.column("level").to_numpy()
        return pa.table({"page": [slot[0] >> _PAGE_BITS], "levels": [page.tobytes()]})

    levels = (
        docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
        .groupBy(F.shiftrightunsigned("shingle", 64 - _SLOT_BITS).alias("slot")).agg(F.floor(F.log2(1 + F.max("n"))).alias("level"))
    )
    table = np.zeros((1 << (_SLOT_BITS - _PAGE_BITS), 1 << _PAGE_BITS), dtype=np.uint8)
    pages = levels.withColumn("page", F.shiftright("slot", _PAGE_BITS)).groupBy("page").applyInArrow(fill, "page long, levels binary")
    for row in pages.collect():
        table[row.page] = np.frombuffer(row.levels, dtype=np.uint8)
    return table.reshape(-1)


@dataclass
class ShingleSets:
    """Sets one after another, each with its rarest shingles first."""

    tokens: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """Equal for equal sets; 0 for empty ones."""
        sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(self.tokens), dtype=np.uint64)))
        return mix(sums[self.bounds[1:]] - sums[self.bounds[:-1]]) * (self.sizes > 0)

    def sketches(self) -> np.ndarray:
        """64 bits a set, of which each shingle flips one: two sets differ in no more bits than shingles."""
        bits, filled = U64(1) << (mix(self.tokens) >> U64(58)), self.sizes > 0
        found = np.zeros(len(filled), dtype=U64)
        if filled.any():
            found[filled] = np.bitwise_xor.reduceat(bits, self.bounds[:-1][filled])
        return found

    def first_keys(self, rule: KeyRule) -> tuple[np.ndarray, np.ndarray]:
        """The keys that each set is searched by, and the numbers of their sets."""
        sizes = self.sizes
        keys = np.maximum(sizes - rule.neighbours, 0)
        wanted = np.minimum(keys, keys - np.ceil(rule.of_all(sizes)).astype(np.int64) + rule.of_first(sizes).astype(np.int64))
        owner = np.repeat(np.arange(len(sizes)), wanted)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(wanted) - wanted, wanted) + self.bounds[owner]
        if rule.neighbours:
            return mix(self.tokens[at] * U64(3) + self.tokens[at + 1]), owner
        return self.tokens[at] << _RARITY_BITS, owner

    def of(self, i: int) -> np.ndarray:
        return self.tokens[self.bounds[i] : self.bounds[i + 1]]


def _by_owner(token: np.ndarray, owner: np.ndarray, n_items: int) -> np.ndarray:
    """Order by owner, then token: one sort of both in 64 bits, or two where the cut tokens tie."""
    bits = n_items.bit_length()
    key = (owner.astype(U64) << U64(64 - bits)) | (token >> U64(bits))
    order = np.argsort(key)
    tied = np.flatnonzero(np.diff(key[order]) == 0)
    if (token[order[tied]] > token[order[tied + 1]]).any():
        return np.lexsort((token, owner))
    return order


def shingle_sets(words: np.ndarray, item: np.ndarray, n_items: int, size: int, common: np.ndarray) -> ShingleSets:
    """Distinct shingles of ``size`` words within each item; a shorter item is one shingle.

    ``item`` numbers the words' items in ascending order; ``common`` is the
    table made by :func:`shingle_counts`.
    """
    counts = np.bincount(item, minlength=n_items)
    firsts = np.concatenate(([0], np.cumsum(counts)))[:-1]
    tokens, owners = [], []
    for length in range(1, size + 1):
        if length < size:
            owner = np.flatnonzero(counts == length)
            own = words[(firsts[owner][:, None] + np.arange(length)).ravel()]
            hashes = sequence_hashes(own, length)[::length]
        else:
            hashes = sequence_hashes(words, length)
            whole = item[: len(hashes)] == item[length - 1 :] if len(hashes) else np.zeros(0, bool)
            hashes, owner = hashes[whole], item[: len(hashes)][whole].astype(np.int64)
        often = common[hashes >> np.uint64(64 - _SLOT_BITS)].astype(np.uint64)
        tokens.append((hashes >> np.uint64(6)) | (often << _RARITY_SHIFT))
        owners.append(owner)
    token, owner = np.concatenate(tokens), np.concatenate(owners)
    order = _by_owner(token, owner, n_items)
    token, owner = token[order], owner[order]
    new = np.ones(len(token), bool)
    new[1:] = (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])
    return ShingleSets(token[new], np.searchsorted(owner[new], np.arange(n_items + 1)))


def _joined_links(table: pa.Table) -> pa.Table:
    """(node, component) of all nodes of some links."""
    ends = [table.column(name).to_numpy() for name in ("a", "b")]
    nodes, number = np.unique(np.concatenate(ends), return_inverse=True)
    a, b = np.split(number, 2)
    low = np.arange(len(nodes))
    while (low[a] != low[b]).any():
        # Point the roots of both ends at the lower one, then every node at its root.
        least = np.minimum(low[a], low[b])
        np.minimum.at(low, low[a], least)
        np.minimum.at(low, low[b], least)
        while (low[low] != low).any():
            low = low[low]
    return pa.table({"node": nodes, "component": nodes[low]})


def connected_components(edges: DataFrame, one_task_links: int = ONE_TASK_LINKS) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is its least node.

    More than ``one_task_links`` links are worked on by all tasks: they
    alternate between pointing each node's larger neighbours and its smaller
    ones at the least neighbour, until nothing changes. Each round is written
    to the shared checkpoint folder, and only counts reach the driver.
    """
    links = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] <= one_task_links:
            return links.withColumn("all", F.lit(0)).groupBy("all").applyInArrow(_joined_links, "node long, component long")
        if state == before:
            break
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialize(small.union(least).distinct())
    roots = links.select("b").distinct().select("b", F.col("b").alias("c"))
    return links.union(roots).toDF("node", "component")


@dataclass
class DividedTexts:
    """The sets of some texts, in order, with each one's text and its place in that text."""

    sets: ShingleSets
    text: np.ndarray
    place: np.ndarray


# Packed rows: (item, doc_id, place, size) of sets and of copies, which follow an
# equal set of the same texts; (item, sketch, token, size) of tokens, of which 32 bits tell those of a
# hash range apart; (item, node) of links to common tokens.
_PACKED = "kind string, part int, one binary, two binary, three binary, four binary"
_COLUMNS = {
    "sets": (U64, np.int64, np.int32, np.int32), "copies": (U64, np.int64, np.int32, np.int32),
    "tokens": (U64, U64, np.uint32, np.int32), "links": (U64, U64),
}
_MERGED = "doc_id long, place int, size int, first boolean, item long, other long, met int, need int"
_MERGED_KINDS = [pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]


def _new(*columns: np.ndarray) -> np.ndarray:
    """Where sorted columns hold other values than in the row before."""
    new = np.ones(len(columns[0]), dtype=bool)
    if len(new):
        new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return new


def _packed(kind: str, part: int, *columns: np.ndarray) -> tuple:
    values = [column.astype(t).tobytes() for column, t in zip(columns, _COLUMNS[kind])]
    return kind, part, *values, *[None] * (4 - len(values))


def _by_range(kind: str, parts: int, hashes: np.ndarray, *columns: np.ndarray) -> list[tuple]:
    """A packed row for each range of the hashes, which are sorted."""
    cuts = np.searchsorted(part_of(hashes, parts), np.arange(parts + 1))
    return [_packed(kind, p, *[c[a:b] for c in columns]) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]


def _short(token: np.ndarray) -> np.ndarray:
    return (token >> _RARITY_BITS).astype(np.uint32)


def _nodes(part: np.ndarray | int, short: np.ndarray) -> np.ndarray:
    """Nodes that stand for tokens, by their hash ranges and short forms."""
    return mix((np.asarray(part).astype(U64) << U64(32)) | short)


def packed_sets(ids: np.ndarray, divided: DividedTexts, least: int, rule: KeyRule, parts: int) -> list[tuple]:
    """Packed rows of all sets with ``least`` shingles or more, and of their first keys.

    Of equal sets one brings its keys along, unless it is so small that one
    shingle more or less makes a set dissimilar: then only equal ones match. A
    key that many of the sets share is sent for the first few; the others
    are linked to a node for the key itself.
    """
    sets, text, place = divided.sets, divided.text, divided.place
    size, item = sets.sizes, sets.fingerprints()
    use = np.flatnonzero(size >= least)
    if not len(use):
        return []
    use = use[np.lexsort((place[use], ids[text[use]], item[use]))]
    new = _new(item[use])
    first, again = use[new], use[~new]
    anywhere = int(mix(ids[:1])[0] % U64(parts))
    rows = _by_range("sets", parts, item[first], item[first], ids[text[first]], place[first], size[first])
    if len(again):
        rows.append(_packed("copies", anywhere, item[again], ids[text[again]], place[again], size[again]))
    wanted = np.zeros(len(size), dtype=bool)
    wanted[first] = size[first] >= rule.similarity * (size[first] + 1) - 1e-9
    sketch = sets.sketches()
    token, owner = sets.first_keys(rule)
    token, owner = token[wanted[owner]], owner[wanted[owner]]
    order = np.argsort(token)
    token, owner = token[order], owner[order]
    begins = np.flatnonzero(_new(token))
    lead = np.repeat(begins, np.diff(begins, append=len(token)))
    sent = np.arange(len(token)) - lead <= SHORT_LIST
    own = owner[sent]
    rows += _by_range("tokens", parts, token[sent], item[own], sketch[own], _short(token[sent]), size[own])
    if not sent.all():
        rows.append(_packed("links", anywhere, item[owner[~sent]], _nodes(part_of(token[~sent], parts), _short(token[~sent]))))
    return rows


def meetings(
    part: int, item: np.ndarray, sketch: np.ndarray, token: np.ndarray, size: np.ndarray, rule: KeyRule
) -> tuple[np.ndarray, ...]:
    """(item, other, met, need) of items that share tokens of a hash range.

    Items that meet under a rare token are paired if their sizes and sketches
    fit. Most long sets that meet by chance do not, and the number of chance meetings
    grows with the square of the input. Under a
    token that more than ``SHORT_LIST`` items share, each is linked to a node
    for the token, and needs no other meeting. So the number of rows stays in
    proportion to the tokens, and no item is needed to connect others.
    """
    order = np.argsort(token)
    same = np.diff(token[order]) == 0
    order = order[np.append(same, False) | np.append(False, same)] if len(order) else order
    order = order[np.lexsort((item[order], token[order]))]
    order = order[_new(token[order], item[order])]
    token, item, size, sketch = token[order], item[order], size[order], sketch[order]
    begins = np.flatnonzero(_new(token))
    lengths = np.diff(begins, append=len(token))
    common = np.repeat(lengths > SHORT_LIST, lengths)
    ours, theirs = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for step in range(1, SHORT_LIST):
        low = np.flatnonzero((token[step:] == token[:-step]) & ~common[step:])
        fits = rule.may_fit(size[low], sketch[low], size[low + step], sketch[low + step])
        ours.append(low[fits] + step)
        theirs.append(low[fits])
    a, b = np.concatenate(ours), np.concatenate(theirs)
    _, at, met = np.unique(mix(item[a] * U64(0xD6E8FEB86659FD93) + item[b]), return_index=True, return_counts=True)
    a, b = a[at], b[at]
    smaller = np.minimum(size[a], size[b])
    need = np.minimum(rule.of_first(smaller), np.ceil(rule.of_all(smaller)))
    star = np.flatnonzero(common)
    return (
        np.append(item[a], item[star]), np.append(item[b], _nodes(part, token[star])),
        np.append(met, np.ones(len(star))), np.append(need, np.zeros(len(star))),
    )


def _merge(table: pa.Table, rule: KeyRule) -> pa.Table:
    kind = table.column("kind")[0].as_py()
    one, two, *rest = [
        np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=t)
        for name, t in zip(("one", "two", "three", "four"), _COLUMNS[kind])
    ]
    if kind in ("sets", "copies"):
        order = np.lexsort((rest[0], two, one)) if kind == "sets" else np.arange(len(one))
        first = _new(one[order]) & (kind == "sets")
        found = {"doc_id": two[order], "place": rest[0][order], "size": rest[1][order], "first": first, "item": one[order].view(np.int64)}
    else:
        links = one, two, np.ones(len(one)), np.zeros(len(one))
        part = table.column("part")[0].as_py()
        item, other, met, need = meetings(part, one, two, *rest, rule) if kind == "tokens" else links
        found = {"item": item.view(np.int64), "other": other.view(np.int64), "met": met.astype(np.int32), "need": need.astype(np.int32)}
    names = [column.split()[0] for column in _MERGED.split(", ")]
    n = len(found["item"])
    return pa.table({name: pa.array(found[name]) if name in found else pa.nulls(n, t) for name, t in zip(names, _MERGED_KINDS)})


def search_similar(
    docs: DataFrame, divide: Callable[[list[bytes]], DividedTexts], least: int, similarity: float, most: int,
    search: Callable[[pa.Table], pa.Table], result: str, neighbours: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """All sets of the texts, and what ``search`` finds among those that may be similar.

    The first frame has doc_id, place, size and item, which equal sets share,
    of each set with ``least`` shingles or more; ``first`` marks the earliest
    of equal ones. ``search`` gets groups of first sets as doc_id, place and
    tokens. Any two similar ones meet in a group, perhaps in several. A cell
    with more than ``most`` sets is divided by what links its sets, then by size and, where that is not
    enough, into blocks, of which each group holds two; small cells share a group.
    ``neighbours`` chooses the keys that sets meet by, see :class:`KeyRule`.
    """
    rule = KeyRule(similarity, neighbours)
    parts = max(text_parts(docs, _PART_BYTES), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    texts = docs.select("doc_id", "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int32(), *[pa.binary()] * 4]
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for lo, hi, values in grouped_texts(batch.column(1)):
                rows = packed_sets(ids[lo:hi], divide(values), least, rule, parts)
                columns = [pa.array([row[k] for row in rows], type=t) for k, t in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=["kind", "part", "one", "two", "three", "four"])

    packed = texts.mapInArrow(pack, _PACKED)
    merged = materialize(packed.groupBy("kind", "part").applyInArrow(lambda table: _merge(table, rule), _MERGED))
    members = merged.where("doc_id is not null").select("doc_id", "place", "size", "first", "item")
    firsts = members.where("first")
    met = merged.where("other is not null").groupBy("item", "other").agg(F.sum("met").alias("met"), F.min("need").alias("need"))
    # A set that meets others under too few of its first keys is similar to none of them.
    least_size = F.ceil(similarity * F.col("size") - 1e-9)
    enough = F.least(rule.of_first(least_size), F.ceil(rule.of_all(least_size)))
    possible = (
        met.select(F.explode(F.array("item", "other")).alias("item"), "met").groupBy("item").agg(F.sum("met").alias("met"))
        .join(firsts, "item").where(F.col("met") >= enough)
    )
    links = materialize(
        met.where("met >= need").join(possible, "item", "left_semi").select(F.col("item").alias("a"), F.col("other").alias("b"))
    )
    cells = materialize(connected_components(links).toDF("item", "cell").join(firsts, "item").select("item", "cell", "size"))
    placed = (
        _search_groups(_divided_cells(cells, links, most), similarity, most, 8 * parts).join(firsts, "item")
        .groupBy("doc_id").agg(F.collect_list(F.struct("place", "groups")).alias("wanted"))
    )

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int32(), pa.list_(pa.string()), pa.list_(pa.int64())]
        for batch in batches:
            for lo, hi, values in grouped_texts(batch.column(1)):
                divided = divide(values)
                begins = np.searchsorted(divided.text, np.arange(hi - lo))
                rows = [
                    (batch.column(0)[i].as_py(), one["place"], one["groups"], divided.sets.of(begins[i - lo] + one["place"]).view(np.int64))
                    for i in range(lo, hi) for one in batch.column(2)[i].as_py()
                ]
                columns = [pa.array([row[k] for row in rows], type=t) for k, t in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "place", "groups", "tokens"])

    found = (
        texts.join(placed, "doc_id").mapInArrow(full_sets, "doc_id long, place int, groups array<string>, tokens array<long>")
        .select("doc_id", "place", F.explode("groups").alias("group"), "tokens")
        .groupBy("group").applyInArrow(search, result)
    )
    return members, found


def _divided_cells(cells: DataFrame, links: DataFrame, most: int) -> DataFrame:
    """(item, cell, size), with the sets of each cell above ``most`` in smaller cells, perhaps in several.

    Chains of links, such as passages that long lines share, make large cells of
    sets that are mostly dissimilar. Similar ones are linked to each other or to the
    same key. So each end of a link stands for a cell of its own; those with the same
    least set, as the keys of one passage have, are one.
    """
    large = materialize(cells.groupBy("cell").count().where(F.col("count") > most))
    if large.isEmpty():
        return cells
    sets = cells.join(large, "cell", "left_semi").select("item")
    # A set has many links and few cells: its size follows once the cells are known.
    ends = materialize(links.toDF("item", "hub").union(links.select("b", "b")).join(sets, "item", "left_semi").distinct())
    least = ends.groupBy("hub").agg(F.min("item").alias("cell"))
    divided = ends.join(least, "hub").select("item", "cell").distinct()
    return materialize(
        cells.join(large, "cell", "left_anti").select("item", "cell", "size").union(
            divided.join(cells.select("item", "size"), "item").select("item", "cell", "size")
        )
    )


def _search_groups(items: DataFrame, similarity: float, most: int, shared: int) -> DataFrame:
    """(item, groups): the groups in which each item meets all of its cell that may be similar.

    Similar sets have similar sizes, so a large cell is first divided into
    overlapping bands of sizes, and only a large band into blocks.
    """
    # A little wider than the similarity allows, so that rounding cannot part two sets.
    width = max(1e-6, -1.001 * math.log(similarity))
    band = F.floor(F.log("size") / width)
    bands = F.when(F.col("members") <= most, F.array(F.lit(-1).cast("long"))).otherwise(F.array(band, band + 1))
    cells = items.groupBy("cell").agg(F.count(F.lit(1)).alias("members"))
    placed = items.join(cells, "cell").select("item", "cell", F.explode(bands).alias("band"))
    sizes = placed.groupBy("cell", "band").agg(F.ceil(2 * F.count(F.lit(1)) / most).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.concat_ws("/", "cell", "band", F.least(own, other), F.greatest(own, other)),
    )
    together = F.array(F.pmod(F.xxhash64("cell", "band"), F.lit(shared)).cast("string"))
    groups = placed.join(sizes, ["cell", "band"]).select(
        "item", F.when(F.col("blocks") <= 2, together).otherwise(pairs).alias("groups")
    )
    return groups.groupBy("item").agg(F.array_distinct(F.flatten(F.collect_list("groups"))).alias("groups"))


class CellIndex:
    """Inverted lists over the sets of one cell."""

    def __init__(self, sets: list[np.ndarray]):
        self.n = len(sets)
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        tokens = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        _, numbers = np.unique(tokens, return_inverse=True)
        owner = np.repeat(np.arange(self.n), self.sizes)
        self.entries = np.sort(numbers.astype(np.int64) * self.n + owner)
        self.lengths = np.bincount(numbers)
        self.starts = np.concatenate(([0], np.cumsum(self.lengths)))
        cuts = np.cumsum(self.sizes)[:-1]
        self.sets = np.split(numbers.astype(np.int64), cuts) if self.n else []

    def postings(self, tokens: np.ndarray) -> np.ndarray:
        """Items of the given tokens' lists, one list after another."""
        lengths = self.lengths[tokens]
        steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return self.entries[np.repeat(self.starts[tokens], lengths) + steps] % self.n

    def count_held(self, tokens: np.ndarray, items: np.ndarray) -> np.ndarray:
        """How many of the tokens each item holds, by binary search in their lists."""
        held = np.zeros(len(items), dtype=np.int64)
        step = max(1, (1 << 20) // max(1, len(tokens)))
        for at in range(0, len(items), step):
            wanted = tokens[:, None] * self.n + items[None, at : at + step]
            place = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
            held[at : at + step] = (self.entries[place] == wanted).sum(axis=0)
        return held
