"""Prepare the stored documents for training a language model.

Each stage takes (spark, docs, sf_dir) and works on what its predecessor kept.
The first four return the columns of the documents table, the last one the
token ids of the remaining texts. ``run`` writes each result as Parquet to the
shared work folder and gives the next stage the written table, so a lost
executor never sends the work back beyond the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careweave.llm.byte_bpe import decode_tokens, encode_texts
from careweave.llm.decontamination import without_benchmark
from careweave.llm.line_dedup import without_repeated_lines
from careweave.llm.ngram_join import one_of_each_group
from careweave.llm.toxicity import score_toxicity
from careweave.session import limit_python_batches, new_work_path
from careweave.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the stored labels does not call toxic."""
    limit_python_batches(spark)
    # The scoring adds columns of its own; the documents' columns of those names are set aside.
    aside = {c: f"__own_{c}" for c in docs.columns if c in ("score", "predicted")}
    scored = score_toxicity(docs.withColumnsRenamed(aside), read_table(spark, sf_dir, "labels"))
    return scored.where("predicted = 0").select(*[F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that nearly repeat an earlier one."""
    limit_python_batches(spark)
    return without_repeated_lines(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    limit_python_batches(spark)
    return one_of_each_group(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the stored benchmark."""
    limit_python_batches(spark)
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, checked by decoding them again."""
    limit_python_batches(spark)
    encoded = encode_texts(docs.select("doc_id", "text"))
    checked = decode_tokens(encoded)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return checked.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", same.alias("round_trip")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_similar),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
