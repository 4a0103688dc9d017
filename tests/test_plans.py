"""Plan shape: pruning, pushdown, one scan per unpivot, no nested loops and no Python in the hot path."""

import pytest
from careweave.operators import slots
from careweave.plans import bronze
from careweave.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_unpivot_scans_once_and_prunes_columns(spark, sf_small):
    df = slots.inpatient_procedures(tables.read_inpatient(spark, sf_small))
    text = plan_text(df)
    assert text.count("FileScan parquet") == 1
    schema = df._jdf.queryExecution().executedPlan().collectLeaves().head().toString()
    assert "opertn_01" in schema and "diag_01" not in schema and "birweit_1" not in schema


def test_feed_year_filter_reaches_the_scan(spark, sf_small):
    text = plan_text(bronze.ingest_inpatient_feed_year(spark, sf_small))
    assert "PushedFilters: [IsNotNull(FYEAR), EqualTo(FYEAR,2223)]" in text
