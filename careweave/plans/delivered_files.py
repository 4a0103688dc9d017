"""Load yearly extracts from delivered text files with quoted fields.

A delivery is a folder of extract folders, each with its header file and
headerless data files. Records that load cleanly go to one table per dataset,
typed by the catalogue; the others go to a quarantine table with their place
and the reason, where they can be mended and delivered again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careweave import datasets as ds
from careweave.plans.deliveries import for_each_dataset, typed_lines
from careweave.plans.silver import write_and_read
from careweave.session import materialize, new_work_path, session_conf
from careweave.sources import extracts

PLACE = ("path", "line_no")


def load_delivery(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load all files below ``root`` and return one row per record, with the reason if it was set aside.

    Tables are written below ``store``, by default a new folder below the
    shared work folder: ``apc``, ``opa``, ``aae`` and ``quarantine``. Files of
    folders without a header file are left out. Header names that the
    catalogue does not know fail the load, all together, before it writes.
    """
    store = (store or new_work_path(spark, "delivered")).rstrip("/")
    headers = extracts.read_header_files(spark, root, ["*"])
    lines = extracts.read_data_files(spark, root, ["*"])
    records = for_each_dataset(lambda dataset: typed_lines(lines, headers, dataset, quoted=True, keep=PLACE))
    # Line numbers need every scan of the files to be divided alike, also while executors come and go.
    with session_conf(spark, {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)}):
        problems = materialize(extracts.line_problems(lines, headers, quoted=True))
        set_aside = reduce(DataFrame.unionByName, [_places(df, dataset) for dataset, df in records.items()])
        quarantine = set_aside.join(problems.select(*PLACE, "reason", "column_name"), list(PLACE))
        quarantine.write.mode("overwrite").parquet(f"{store}/quarantine")
        loaded = [
            _places(write_and_read(spark, df.join(problems, list(PLACE), "left_anti"), f"{store}/{dataset.label}", ["fyear"]), dataset)
            for dataset, df in records.items()
        ]
    stored = spark.read.schema(quarantine.schema).parquet(f"{store}/quarantine")
    clean = reduce(DataFrame.unionByName, loaded)
    return clean.unionByName(stored, allowMissingColumns=True).select(*PLACE, "record_key", "procode3", "reason", "column_name")


def _places(records: DataFrame, dataset: ds.Dataset) -> DataFrame:
    return records.select(*PLACE, F.col(dataset.key).alias("record_key"), "procode3")
