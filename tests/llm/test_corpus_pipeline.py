"""Every stage of the corpus pipeline on small made-up documents with odd rows."""

import numpy as np
import pytest

import corpus_pipeline
from careweave.llm import byte_bpe

SCHEMA = "doc_id long, text string, lang string, score int, predicted string, line int, component_id int"
ITEM = "the quick auditor counted seventeen copper kettles behind the old harbour office on a foggy winter morning"


def article(seed, words=60):
    rng = np.random.default_rng(seed)
    return " ".join(f"w{n}" for n in rng.integers(0, 400, words))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    near = article(777).replace(" ", "\n", 3)
    texts = [article(i) for i in range(30)] + [f"{article(100 + i)} you horrid fools" for i in range(30)]
    texts += [near, near + " tail", None, "", " \n", f"{article(200)} {ITEM} {article(201)}", "one\none\ntwo", article(300, 30_000)]
    rows = [(i, text, None if i % 5 else "en", 42, "own", None, i) for i, text in enumerate(texts)]
    rows += [(1000, article(1), "en", 1, "x", 1, 1), (1000, article(1), "en", 1, "x", 1, 1), (None, article(400), None, None, None, None, None)]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 30)) for i in range(60)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, rows


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_on_odd_and_on_no_documents(spark, corpus, name, stage):
    root, rows = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = stage(spark, docs, root)
    assert stage(spark, docs.limit(0), root).count() == 0
    if name == "byte_bpe":
        kept = {row.doc_id: row for row in found.collect()}
        assert len(kept) == len({row[0] for row in rows}) and all(row.round_trip for row in kept.values())
        assert len(byte_bpe.TreeCodec(byte_bpe.read_ranks()).encode(rows[0][1])) == kept[0].n_tokens
        return
    assert found.columns == docs.columns
    kept = [tuple(row) for row in found.collect()]
    ids = {row[0] for row in kept}
    unchanged = [(*row[:1], *row[2:]) for row in kept]
    assert all((*row[:1], *row[2:]) in unchanged for row in rows if row[0] in ids)
    gone = {"toxicity": set(range(30, 60)), "line_dedup": set(), "ngram_jaccard_join": {61, 1000}, "benchmark_decontamination": {65}}
    assert {row[0] for row in rows} - ids == gone[name]
    if name == "line_dedup":
        texts = {row[0]: row[1] for row in kept}
        assert len(kept) == len(rows) and (texts[1000], texts[66], texts[62]) == ("", "one\ntwo", None)


def test_all_stages(spark, corpus):
    root, _ = corpus
    kept = {row.doc_id for row in corpus_pipeline.run(spark, root).collect()}
    assert set(range(30)) <= kept and not kept & {*range(30, 60), 65}
