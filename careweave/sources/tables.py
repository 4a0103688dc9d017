"""Readers for the stored activity, sidecar and lookup tables.

Tables live as Parquet below a root folder: ``<root>/<name>.parquet`` for a
single table, or a folder partitioned by ``fyear`` for a table this library
wrote. Readers stay lazy so Catalyst can prune columns and push filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPATIENT = "inpatient_episodes"
OUTPATIENT = "outpatient_appointments"
EMERGENCY = "emergency_attendances"
INPATIENT_FEED = "apc_feed"
OUTPATIENT_FEED = "opa_feed"
EXTRACT_HEADERS = "extract_headers"
EXTRACT_LINES = "extract_lines"
PERSON_TOKENS = "person_tokens"
DISMETH_PATCH = "dismeth_patch"
DISTRICT_LOOKUP = "district_lookup"
REGION_LOOKUP = "region_lookup"
COMORBIDITY_RULES = "comorbidity_rules"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table by name from a root folder, with the columns of all its years."""
    return spark.read.option("mergeSchema", "true").parquet(table_path(root, name))


def read_inpatient(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, INPATIENT)


def read_outpatient(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, OUTPATIENT)


def read_emergency(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EMERGENCY)
