"""The search for similar sets, with sets given as lines of numbers, the rarest first."""

import numpy as np
import pyarrow as pa

from careweave.llm.line_dedup import earlier_matches
from careweave.llm.shingle_sets import DividedTexts, KeyRule, ShingleSets, _divided_cells, connected_components, meetings, search_similar


def test_similar_sets_meet_under_a_common_shingle(spark):
    """Each pair shares three first shingles, one of them with 17 sets that are similar to nothing."""
    long, short = [], []
    for at in range(0, 200_000, 1000):
        rest = [at + 100, *range(at + 200, at + 205)]
        others = [[at + 10 + k, at + 40 + k, at + 100, at + 300 + k] for k in range(17)]
        others.insert(at // 1000 % 18, [*range(at + 1, at + 5), *rest])
        long += others
        short.append([at + 1, at + 2, *rest])
    texts = ["\n".join(" ".join(map(str, one)) for one in sets) for sets in (long, short)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartitionByRange(2, "doc_id")

    def divide(texts):
        lines = [(i, k, line.split()) for i, text in enumerate(texts) for k, line in enumerate(text.decode().split("\n"))]
        tokens = np.array([int(token) for *_, line in lines for token in line], dtype=np.uint64)
        sets = ShingleSets(tokens, np.cumsum([0, *[len(line) for *_, line in lines]]))
        return DividedTexts(sets, np.array([i for i, *_ in lines]), np.array([k for _, k, _ in lines]))

    def search(table):
        table = table.sort_by([("doc_id", "ascending"), ("place", "ascending")])
        sets = [one.values.to_numpy().view(np.uint64) for one in table.column("tokens").combine_chunks()]
        return table.select(["doc_id", "place"]).filter(pa.array(earlier_matches(sets)))

    _, found = search_similar(docs, divide, 1, 0.8, 1000, search, "doc_id long, place int")
    assert {tuple(row) for row in found.collect()} == {(1, k) for k in range(len(short))}


def test_components_joined_by_one_task_or_by_all(spark):
    rng = np.random.default_rng(3)
    pairs = [*rng.integers(0, 400, (220, 2)).tolist(), *[[500 + k, 501 + k] for k in range(60)], *[[700, 701 + k] for k in range(50)]]
    least = {node: node for pair in pairs for node in pair}
    for _ in least:
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    edges = spark.createDataFrame(pairs, "a long, b long").repartition(4)
    linked = {node for a, b in pairs if a != b for node in (a, b)}
    for one_task_links in (0, 1000):
        found = {row.node: row.component for row in connected_components(edges, one_task_links).collect()}
        assert found == {node: least[node] for node in linked}
    assert connected_components(edges.limit(0)).count() == 0


def test_a_large_cell_is_divided_once(spark):
    cells = spark.createDataFrame([(i, 1, 10 * i) for i in range(1, 6)] + [(8, 8, 7), (9, 8, 7)], "item long, cell long, size int")
    # 2 and 3 are linked to 1; 3, 4 and 5 to the key 100; 9 to 8.
    links = spark.createDataFrame([(2, 1), (3, 1), (3, 100), (4, 100), (5, 100), (9, 8)], "a long, b long")
    divided = _divided_cells(cells, links, 4)
    assert sorted(map(tuple, divided.collect())) == [
        (1, 1, 10), (2, 1, 20), (3, 1, 30), (3, 3, 30), (4, 3, 40), (5, 3, 50), (8, 8, 7), (9, 8, 7),
    ]
    # Later steps read the divided cells several times and must not join the links again.
    assert "Join" not in divided._jdf.queryExecution().optimizedPlan().toString()


def test_long_sets_that_share_a_key_by_chance_are_not_paired():
    """Each twenty sets share one key; only the first two of them are similar, with 36 of 44 shingles."""
    rng = np.random.default_rng(5)
    rows = []
    for key in range(100):
        sets = rng.integers(1, 2**63, (20, 40), dtype=np.uint64)
        sets[1, :36] = sets[0, :36]
        rows += [(key, one) for one in sets]
    sets = ShingleSets(np.concatenate([one for _, one in rows]), np.arange(0, 40 * len(rows) + 1, 40))
    item, token = np.arange(len(rows), dtype=np.uint64), np.array([key for key, _ in rows], dtype=np.uint32)
    found, other, met, _ = meetings(0, item, sets.sketches(), token, sets.sizes, KeyRule(0.8, neighbours=True))
    pairs = {(int(min(a, b)), int(max(a, b))) for a, b in zip(found, other)}
    assert {(20 * key, 20 * key + 1) for key in range(100)} <= pairs
    assert len(pairs) < 200  # of 19,000 that meet
