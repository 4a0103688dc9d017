"""Running emergency attendance counts per provider and arrival date.

Records arrive as Parquet files in a landing folder. A Structured Streaming
aggregation keeps, per ``procode3`` and ``arrivaldate``, the number of
attendances and of waits over four hours. There is no watermark on purpose:
a late record for an old date still updates that date's counts, and the
state is bounded by providers times calendar days, not by records.

State and progress live in the checkpoint folder, so a stopped query
restarted on the same checkpoint resumes where it left off and gives the
same counts. Each micro-batch rewrites the current counts to a snapshot
table (complete output mode through ``foreachBatch``); a replayed batch
rewrites the same snapshot.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from careweave.session import new_work_path
from careweave.sources import tables

FOUR_HOURS_MINUTES = 240


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system the session uses."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def source_glob(path: str) -> str:
    """A streaming file source needs a folder or a glob; a single file becomes a glob of itself."""
    if path.endswith("/") or os.path.isdir(path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def attendance_counts(arrivals: DataFrame) -> DataFrame:
    """Attendances and waits over four hours per provider and non-null arrival date."""
    return (
        arrivals.where(F.col("arrivaldate").isNotNull())
        .groupBy("procode3", "arrivaldate")
        .agg(
            F.count(F.lit(1)).alias("attendances"),
            F.count_if(F.col("depdur") > FOUR_HOURS_MINUTES).alias("waits_over_4h"),
        )
    )


def start_attendance_counts(
    spark: SparkSession,
    source: str,
    schema: StructType,
    checkpoint: str,
    snapshot: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the running-count query over Parquet files arriving at ``source``.

    ``snapshot`` receives the full current counts after every micro-batch.
    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running until stopped.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arrivals = reader.parquet(source_glob(source)).select("procode3", "arrivaldate", "depdur")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(snapshot)

    writer = (
        attendance_counts(arrivals)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_emergency_attendance_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run the count stream over the emergency table until caught up; return the final counts."""
    work = work or new_work_path(spark, "attendance_counts_stream")
    source = tables.table_path(root, tables.EMERGENCY)
    schema = spark.read.parquet(source).select("procode3", "arrivaldate", "depdur").schema
    query = start_attendance_counts(spark, source, schema, f"{work}/checkpoint", f"{work}/counts")
    query.awaitTermination()
    if not path_exists(spark, f"{work}/counts"):
        # Nothing arrived, so no batch wrote a snapshot: the counts are empty.
        return attendance_counts(spark.createDataFrame([], schema))
    return spark.read.parquet(f"{work}/counts").select("procode3", "arrivaldate", "attendances", "waits_over_4h")
