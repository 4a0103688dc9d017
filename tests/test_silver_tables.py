"""Silver tables: layout, column order and reruns."""

import glob
import os

import pandas as pd

from careweave.plans import silver

from oracle import rows_of


def _table_rows(spark, path):
    df = spark.read.option("basePath", path).parquet(path)
    return rows_of(df.toPandas(), sorted(df.columns))


def test_refresh_rerun_gives_the_same_tables(spark, sf_small, scratch):
    store = os.path.join(scratch, "aae_store")
    silver.refresh_emergency_silver(spark, sf_small, store)
    names = ["aae", "aae_diagnoses", "aae_investigations", "aae_treatments"]
    first = {n: _table_rows(spark, os.path.join(store, n)) for n in names}
    silver.refresh_emergency_silver(spark, sf_small, store)
    second = {n: _table_rows(spark, os.path.join(store, n)) for n in names}
    assert first == second
    for n in names:
        top = {os.path.basename(p).split("=")[0] for p in glob.glob(os.path.join(store, n, "*=*"))}
        assert top == {"fyear"}
        inner = {os.path.basename(p).split("=")[0] for p in glob.glob(os.path.join(store, n, "*=*", "*=*"))}
        assert inner == {"procode3"}


def test_episode_table_layout_and_column_order(spark, sf_small, scratch):
    store = os.path.join(scratch, "apc_store")
    table = silver.build_inpatient_episodes_silver(spark, sf_small, store)
    leaves = glob.glob(os.path.join(store, "apc", "fyear=*", "procode3=*", "last_episode_in_spell=*"))
    assert leaves and {os.path.basename(p) for p in leaves} <= {"last_episode_in_spell=true", "last_episode_in_spell=false"}
    files = glob.glob(os.path.join(leaves[0], "*.parquet"))
    stored = list(pd.read_parquet(files[0]).columns)
    assert stored == sorted(stored)
    assert dict(table.dtypes)["last_episode_in_spell"] == "boolean"
    assert dict(table.dtypes)["procode3"] == "string"
