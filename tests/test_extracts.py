"""Extract loading and quarantine, checked against a plain-Python reading of the same rules."""

import datetime
import os
import re

import pandas as pd
import pytest
from careweave.sources import sinks

INT_RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def py_value(raw, spark_type):
    if raw is None or raw == "":
        return None
    if spark_type == "string":
        return raw
    if spark_type in INT_RANGES:
        if not re.fullmatch(r"[+-]?[0-9]+", raw):
            return None
        v = int(raw)
        lo, hi = INT_RANGES[spark_type]
        return v if lo <= v <= hi else None
    if spark_type == "float":
        return float(raw) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", raw) else None
    if spark_type == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", raw):
            return None
        try:
            return datetime.date.fromisoformat(raw)
        except ValueError:
            return None
    raise ValueError(spark_type)


def py_names(path, header):
    code = path.split("_", 1)[0]
    fyear = int(path.split("_", 1)[1][:6])
    sep = "|" if fyear < 201920 else ","
    names = [n.strip().lower() for n in header.split(sep)]
    if code == "ae":
        names = [re.sub(r"_$", "_02", re.sub(r"_([0-9])$", r"_0\1", n)) for n in names]
    out = []
    for n in names:
        if n == "soal" and "lsoa01" not in names:
            n = "lsoa01"
        elif n == "soam" and "msoa01" not in names:
            n = "msoa01"
        elif code == "apc":
            n = {"my_dob": "mydob", "pctorgig02": "pctorig02", "pctorgig06": "pctorig06", "respect06": "respct06"}.get(n, n)
        out.append(n)
    return out, sep


def test_replacing_a_year_with_no_rows_clears_only_that_year(spark, scratch):
    target = os.path.join(scratch, "years")
    a = spark.createDataFrame([("k1", "x")], "aekey string, procode3 string")
    sinks.replace_year(a, target, 200910)
    sinks.replace_year(a, target, 201011)
    sinks.replace_year(a.limit(0), target, 201011)
    table = sinks.read_year_table(spark, target)
    assert [(r.aekey, r.fyear) for r in table.collect()] == [("k1", 200910)]


def test_stored_columns_are_alphabetical(spark, scratch):
    target = os.path.join(scratch, "sorted")
    df = spark.createDataFrame([("k", "p", 1)], "zeta string, alpha string, fyear int")
    sinks.replace_year(df, target, 201920)
    files = [f for f in os.listdir(os.path.join(target, "fyear=201920")) if f.endswith(".parquet")]
    stored = pd.read_parquet(os.path.join(target, "fyear=201920", files[0]))
    assert list(stored.columns) == ["alpha", "zeta"]
