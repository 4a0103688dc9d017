"""Table writers: yearly bronze loads and partitioned silver tables.

Bronze tables are Parquet folders partitioned by ``fyear``. Loading a year
replaces exactly that year's folder, once its new rows are complete, so other
years are untouched, a load that fails leaves the old year, an empty load
clears the year, and loading the same year twice leaves the same table. Columns are written in alphabetical order with their catalogue
types, so years with different layouts merge on read.

Silver tables are overwritten whole. Before writing, rows are rebalanced on
the partition columns: adaptive execution splits a provider that holds a
large share of rows over several tasks (and files) and merges small ones,
instead of sending each provider's whole history to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from careweave.operators.conform import sort_columns
from careweave.session import session_conf
from careweave.sources.replacement import keep_schema, replace_folder, stored_schema

# Upper bound on rows per output file, so files stay a manageable size.
MAX_RECORDS_PER_FILE = 5_000_000
# Groups into which a write deals the folders of a table.
FOLDER_GROUPS = 2000
# Small groups are merged until every core has an equal share, however little that is.
SHARE_EQUALLY = {
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}


def replace_year(df: DataFrame, target: str, fyear: int) -> None:
    """Write one financial year into a table partitioned by ``fyear``.

    The ``fyear`` column itself becomes the folder name; every other column
    is stored in alphabetical order.
    """
    body = sort_columns(df.drop("fyear") if "fyear" in df.columns else df)
    keep_schema(df.sparkSession, target, StructType([*body.schema, StructField("fyear", IntegerType())]))
    replace_folder(body, target, f"fyear={fyear}", maxRecordsPerFile=MAX_RECORDS_PER_FILE)


def read_year_table(spark: SparkSession, target: str, schema: StructType | None = None) -> DataFrame:
    """Read a table written by :func:`replace_year` with the columns of all its years.

    They are kept beside the table, so no file is opened to find them.
    """
    schema = schema or stored_schema(spark, target)
    if schema is None:
        return spark.read.option("mergeSchema", "true").parquet(target)
    return read_partitioned(spark, target, schema)


def write_partitioned(df: DataFrame, target: str, by: Sequence[str]) -> None:
    """Overwrite a whole table, partitioned by ``by``, columns in alphabetical order.

    Rows are rebalanced on the partition columns in ``FOLDER_GROUPS`` groups of
    a few folders each. Adaptive execution gives a small table's groups to all
    cores in equal shares, and splits a group that one hot provider makes too
    large. Each part of a split group writes its own file in every folder of the
    group, so small groups keep the number of files close to that of folders
    however large the table is.
    """
    ordered = sort_columns(df)
    with session_conf(df.sparkSession, SHARE_EQUALLY):
        (
            ordered.hint("rebalance", FOLDER_GROUPS, *by)
            .write.mode("overwrite")
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .partitionBy(*by)
            .parquet(target)
        )


def read_partitioned(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """Read a partitioned table back with its own schema.

    Partition values are folder names; without the schema a provider such as
    ``'001'`` would come back as the number 1 and a flag as text.
    """
    parallelism = str(spark.sparkContext.defaultParallelism)
    with session_conf(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}):
        return spark.read.schema(schema).option("basePath", target).parquet(target)


def with_columns_of(df: DataFrame, schema: StructType, order: Sequence[str]) -> DataFrame:
    """Select ``order`` from ``df``, filling absent columns with typed nulls."""
    types = {f.name: f.dataType for f in schema.fields}
    return df.select(
        *[F.col(f"`{c}`") if c in df.columns else F.lit(None).cast(types[c]).alias(c) for c in order]
    )
