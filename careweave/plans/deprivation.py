"""Deprivation jobs over the three activity tables.

Each dataset is banded on its own: ``apc`` (inpatient, dated by
``admidate``), ``opa`` (outpatient, ``apptdate``) and ``aae`` (emergency,
``arrivaldate``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careweave.functions.dates import DEPRIVATION_SWITCH_CALENDAR_YEAR
from careweave.operators import deprivation as ops
from careweave.sources import tables

# dataset label, table, record key, activity date
DATASETS = (
    ("apc", tables.INPATIENT, "epikey", "admidate"),
    ("opa", tables.OUTPATIENT, "attendkey", "apptdate"),
    ("aae", tables.EMERGENCY, "aekey", "arrivaldate"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def deprivation_bands(spark: SparkSession, root: str) -> DataFrame:
    """Decile and quintile of every distinct rank per dataset and year."""
    frames = []
    for label, table, _, _ in DATASETS:
        df = tables.read_table(spark, root, table)
        frames.append(ops.deprivation_bands(df).select(F.lit(label).alias("dataset"), "*"))
    return _union(frames)


def attach_deprivation(spark: SparkSession, root: str) -> DataFrame:
    """Every activity record with its bands and deprivation edition."""
    frames = []
    for label, table, key, date in DATASETS:
        df = tables.read_table(spark, root, table).select(
            F.col(key).alias("record_key"), "fyear", "imd04rk", F.col(date).alias("_date")
        )
        frames.append(
            ops.attach_deprivation(df, "_date").select(
                F.lit(label).alias("dataset"), "record_key", "fyear", "imd04rk",
                "imd_decile", "imd_quintile", "imd_version",
            )
        )
    return _union(frames)


def activity_by_deprivation_quintile(spark: SparkSession, root: str) -> DataFrame:
    """Record counts per dataset, year, quintile and edition.

    Bands depend only on ``(fyear, imd04rk)`` and the edition also on
    whether the date falls in the switch year, so records are counted per
    those keys first (a map-side-combined aggregate) and only the counts
    meet the band table, instead of every record.
    """
    frames = []
    for label, table, _, date in DATASETS:
        df = tables.read_table(spark, root, table)
        in_switch_year = F.coalesce(F.year(date) == DEPRIVATION_SWITCH_CALENDAR_YEAR, F.lit(False))
        counted = df.groupBy("fyear", "imd04rk", in_switch_year.alias("_switch")).agg(
            F.count(F.lit(1)).alias("_rows")
        )
        # A representative date that reproduces the edition rule for the group.
        proxy = F.when(F.col("_switch"), F.make_date(F.lit(DEPRIVATION_SWITCH_CALENDAR_YEAR), F.lit(1), F.lit(1)))
        banded = ops.attach_deprivation(
            counted.withColumn("_date", proxy), "_date", bands=ops.deprivation_bands(df)
        )
        frames.append(
            banded.groupBy(F.lit(label).alias("dataset"), "fyear", "imd_quintile", "imd_version").agg(
                F.sum("_rows").cast("bigint").alias("rows")
            )
        )
    return _union(frames)
