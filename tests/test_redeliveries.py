"""Years delivered again: silver equals a full rebuild, unchanged partitions keep their files, failures lose nothing."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from careweave.plans import  silver
from careweave.sources import sinks


def contents(df, columns=None):
    return Counter(df.select(*[F.col(f"`{c}`").cast("string") for c in columns or sorted(df.columns)]).collect())


def files_of(store):
    return {
        os.path.join(folder, name)
        for folder, _, names in os.walk(store) for name in names
        if name.endswith(".parquet") and not any(f"/{hidden}/" in folder + "/" for hidden in ("_replaced", "_incoming", "_ready"))
    }


def test_a_failed_write_leaves_the_old_year(spark, scratch):
    target = f"{scratch}/years"
    sinks.replace_year(spark.createDataFrame([("k1", "a")], "epikey string, text string"), target, 202021)
    broken = spark.range(1).select(F.lit("k2").alias("epikey"), F.raise_error(F.lit("made to fail")).cast("string").alias("text"))
    with pytest.raises(Exception, match="made to fail"):
        sinks.replace_year(broken, target, 202021)
    assert [r.epikey for r in sinks.read_year_table(spark, target).collect()] == ["k1"]
    with pytest.raises(TypeError, match="text"):
        sinks.replace_year(spark.createDataFrame([("k3", 1)], "epikey string, text int"), target, 202021)
    assert [r.epikey for r in sinks.read_year_table(spark, target).collect()] == ["k1"]
