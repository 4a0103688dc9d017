"""Enrichment joins: person ids, discharge methods and area recoding.

All are left joins, so a record without a match keeps its row with nulls,
and a repeated key on the looked-up side repeats the record (use
:func:`repeated_keys` to find such keys first). A joined column replaces a
column of the same name, in its place. The person-id sidecar is as large as
the extract, so it is joined by shuffle; area lookups are small and are
broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careweave.session import checked_broadcast


def _replace_or_append(df: DataFrame, joined: DataFrame, column: str, value: str) -> DataFrame:
    if column in df.columns:
        cols = [F.col(value).alias(column) if c == column else F.col(f"`{c}`") for c in df.columns]
    else:
        cols = [F.col(f"`{c}`") for c in df.columns] + [F.col(value).alias(column)]
    return joined.select(*cols)


def attach_person_id(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Add ``person_id_deid`` from a sidecar of ``record_key``/``tokenid`` rows."""
    side = ids.select(F.col("record_key").alias("_key"), F.col("tokenid").alias("_person"))
    joined = df.join(side, df[key] == side["_key"], "left")
    return _replace_or_append(df, joined, "person_id_deid", "_person")


def patch_discharge_method(df: DataFrame, patch: DataFrame) -> DataFrame:
    """Add ``dismeth`` from a patch of ``epikey``/``dismeth`` rows."""
    side = patch.select(F.col("epikey").alias("_key"), F.col("dismeth").alias("_dismeth"))
    joined = df.join(side, df["epikey"] == side["_key"], "left")
    return _replace_or_append(df, joined, "dismeth", "_dismeth")


def recode_district(df: DataFrame, lookup: DataFrame, year: int) -> DataFrame:
    """Set ``resladst_ons`` from the lookup rows of exactly ``year``, by ``resladst``."""
    side = lookup.where(F.col("year") == year).select(
        F.col("resladst").alias("_code"), F.col("resladst_ons").alias("_ons")
    )
    joined = df.join(checked_broadcast(side), df["resladst"] == F.col("_code"), "left")
    return _replace_or_append(df, joined, "resladst_ons", "_ons")


def recode_region(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Set ``resgor_ons`` from an unversioned lookup, by ``resgor``."""
    side = lookup.select(F.col("resgor").alias("_code"), F.col("resgor_ons").alias("_ons"))
    joined = df.join(checked_broadcast(side), df["resgor"] == F.col("_code"), "left")
    return _replace_or_append(df, joined, "resgor_ons", "_ons")


def repeated_keys(side: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Keys occurring more than once, with row and distinct value counts (null counts as a value)."""
    return (
        side.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            (F.count_distinct(value) + F.max(F.col(value).isNull().cast("int"))).alias("values"),
        )
        .where(F.col("rows") > 1)
    )
