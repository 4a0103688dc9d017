"""Loading a year from raw extract files gives the same rows as loading it from stored rows."""

import gzip
import os

import pandas as pd
import pytest
from careweave.sources import sinks, tables


def test_reading_a_table_by_year_keeps_the_columns_of_every_year(spark, scratch):
    target = tables.table_path(scratch, tables.INPATIENT)
    sinks.replace_year(spark.createDataFrame([("1", "a")], "epikey string, early string"), target, 199900)
    sinks.replace_year(spark.createDataFrame([("2", "b")], "epikey string, late string"), target, 202122)
    found = tables.read_inpatient(spark, scratch)
    assert set(found.columns) == {"epikey", "early", "late", "fyear"} and found.count() == 2
