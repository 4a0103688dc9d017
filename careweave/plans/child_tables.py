"""Jobs that reshape an activity table's repeating groups into long tables.

Each job reads one activity table below ``root``, writes its long child
table partitioned by ``fyear`` and ``procode3`` (below ``store``, or one
folder for each root under the shared work folder) and returns the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careweave.operators import slots
from careweave.plans.silver import BASE_PARTITIONS, silver_store, write_and_read
from careweave.sources import tables


def _written(spark: SparkSession, root: str, df: DataFrame, store: str | None, name: str) -> DataFrame:
    return write_and_read(spark, df, silver_store(spark, store, name, root).path(name), BASE_PARTITIONS)


def inpatient_diagnoses(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Twenty inpatient diagnosis slots as one cleaned code per row."""
    return _written(spark, root, slots.inpatient_diagnoses(tables.read_inpatient(spark, root)), store, "apc_diagnoses")


def inpatient_procedures(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Twenty-four inpatient procedure/date pairs as valid cleaned codes."""
    return _written(spark, root, slots.inpatient_procedures(tables.read_inpatient(spark, root)), store, "apc_procedures")


def inpatient_births(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Nine birth slots as one row per recorded baby."""
    return _written(spark, root, slots.inpatient_births(tables.read_inpatient(spark, root)), store, "apc_births")


def outpatient_diagnoses(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Twelve outpatient diagnosis slots as cleaned codes."""
    return _written(spark, root, slots.outpatient_diagnoses(tables.read_outpatient(spark, root)), store, "opa_diagnoses")


def outpatient_procedures(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Twenty-four outpatient procedure slots, strictly valid codes only."""
    return _written(spark, root, slots.outpatient_procedures(tables.read_outpatient(spark, root)), store, "opa_procedures")


def emergency_diagnoses(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Emergency diagnosis slots 1 to 11, codes as supplied."""
    return _written(spark, root, slots.emergency_diagnoses(tables.read_emergency(spark, root)), store, "aae_diagnoses")


def emergency_investigations(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Emergency investigation slots 1 to 11."""
    return _written(
        spark, root, slots.emergency_investigations(tables.read_emergency(spark, root)), store, "aae_investigations"
    )


def emergency_treatments(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Emergency treatment slots 1 to 11."""
    return _written(spark, root, slots.emergency_treatments(tables.read_emergency(spark, root)), store, "aae_treatments")
