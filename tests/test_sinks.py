"""Layout of written tables."""

import os

from pyspark.sql import functions as F

from careweave.session import session_conf
from careweave.sources import sinks


def test_files_do_not_multiply_in_a_large_table(spark, scratch):
    """Made-up table of 200 folders that is many times larger than one task should write."""
    rows = spark.range(0, 200_000, 1, 8).select(
        (F.col("id") % 2).cast("int").alias("fyear"), (F.col("id") % 200).cast("string").alias("procode3"), F.xxhash64("id").alias("value")
    )
    with session_conf(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        sinks.write_partitioned(rows, f"{scratch}/table", ["fyear", "procode3"])
    files = [name for _, _, names in os.walk(f"{scratch}/table") for name in names if name.endswith(".parquet")]
    assert len(files) == 200
    found = sinks.read_partitioned(spark, f"{scratch}/table", rows.schema)
    assert found.select(*rows.columns).exceptAll(rows).isEmpty() and found.count() == 200_000
