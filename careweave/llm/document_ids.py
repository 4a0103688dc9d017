"""Documents whose ids repeat or are missing, for operators that tell documents apart by id."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careweave.session import materialize

OWN_ID = "__own_doc_id"


def held_out(parts: int, remainder: int) -> Column:
    """Whether a document is kept from a training, by the checksum of its id.

    Documents without an id are never trained on, so they count as held out.
    """
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == remainder, F.lit(True))


def with_distinct_ids(
    docs: DataFrame, job: Callable[[DataFrame], DataFrame], named: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Result of a job that needs distinct ids, over documents with any ids.

    Where ids repeat or are null, each row gets a number of its own in the
    order of doc_id, nulls last, and then of text. The job works on those, and
    the columns ``named`` of its result get the documents' ids back.
    """
    odd = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    if odd.isEmpty():
        return job(docs)
    numbered = materialize(
        docs.withColumnRenamed("doc_id", OWN_ID).orderBy(F.col(OWN_ID).asc_nulls_last(), "text")
        .withColumn("doc_id", F.monotonically_increasing_id())
    )
    own = numbered.select(F.col("doc_id").alias("__number"), OWN_ID)
    found = job(numbered.select(*[F.col("doc_id" if c == "doc_id" else f"`{c}`") for c in docs.columns]))
    for name in named:
        columns = [F.col(OWN_ID).alias(c) if c == name else F.col(f"`{c}`") for c in found.columns]
        found = found.join(own, F.col(f"`{name}`") == F.col("__number")).select(*columns)
    return found
