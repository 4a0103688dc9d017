"""The running attendance counts: incremental files, late rows and restart from the checkpoint."""

import os

from pyspark.sql import functions as F

from careweave.streaming.attendance_counts import attendance_counts, start_attendance_counts

from oracle import rows_of


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))
    part = [f for f in os.listdir(os.path.join(folder, name)) if f.endswith(".parquet")][0]
    os.replace(os.path.join(folder, name, part), os.path.join(folder, f"{name}.parquet"))


def test_restart_with_late_rows_gives_batch_counts(spark, sf_small, scratch):
    source = spark.read.parquet(os.path.join(sf_small, "emergency_attendances.parquet")).select(
        "procode3", "arrivaldate", "depdur", "fyear"
    )
    landing = os.path.join(scratch, "landing")
    staging = os.path.join(scratch, "staging")
    os.makedirs(landing)
    years = sorted(r.fyear for r in source.select("fyear").distinct().collect())
    early, late = years[: len(years) // 2], years[len(years) // 2:]
    _land(source.where(F.col("fyear").isin(early)).drop("fyear"), staging, "early")
    os.replace(os.path.join(staging, "early.parquet"), os.path.join(landing, "early.parquet"))
    schema = source.drop("fyear").schema
    checkpoint, snapshot = os.path.join(scratch, "checkpoint"), os.path.join(scratch, "counts")

    start_attendance_counts(spark, landing, schema, checkpoint, snapshot, max_files_per_trigger=1).awaitTermination()
    first = spark.read.parquet(snapshot)
    expected_first = attendance_counts(source.where(F.col("fyear").isin(early)))
    assert rows_of(first.toPandas(), expected_first.columns) == rows_of(expected_first.toPandas(), expected_first.columns)

    # Later files, including rows for dates already counted, arrive after a stop.
    _land(source.where(F.col("fyear").isin(late)).drop("fyear"), staging, "late")
    os.replace(os.path.join(staging, "late.parquet"), os.path.join(landing, "late.parquet"))
    _land(source.where(F.col("fyear").isin(early[:1])).drop("fyear"), staging, "again")
    os.replace(os.path.join(staging, "again.parquet"), os.path.join(landing, "again.parquet"))
    start_attendance_counts(spark, landing, schema, checkpoint, snapshot, max_files_per_trigger=1).awaitTermination()

    everything = source.unionByName(source.where(F.col("fyear").isin(early[:1])))
    expected = attendance_counts(everything)
    final = spark.read.parquet(snapshot)
    assert rows_of(final.toPandas(), expected.columns) == rows_of(expected.toPandas(), expected.columns)
