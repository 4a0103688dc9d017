"""Worked examples for the column rules, reshaping, bands, flags and scoring.

All rows here are built in the test; codes, keys and rule sets are made up
and mean nothing clinical.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from careweave.functions import (
    admission_group,
    clean_code,
    deprivation_version,
    financial_year,
    financial_year_of_date,
    is_valid_inpatient_procedure,
    is_valid_outpatient_procedure,
    maternity_episode_type,
)
from careweave.operators import conform, linkage, slots, spells

D = datetime.date


def col_values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_code(spark):
    raw = ["I10X-", "M45X0", "M4500A", "J449D", "I21.9", "I10", "m4500", "25000", None, "", " I219"]
    assert col_values(spark, raw, clean_code) == [
        "I10X", "M45X", "M4500", "J449", "I21.", "I10", "m450", "2500", None, "", " I21",
    ]


def test_procedure_validity(spark):
    raw = ["W371", "W3712", "X998", "W37", "-", "w371", None, "X991", " W371", "W371\n"]
    assert col_values(spark, raw, is_valid_inpatient_procedure) == [
        True, True, True, True, False, False, False, True, False, True,
    ]
    assert col_values(spark, raw, is_valid_outpatient_procedure) == [
        True, False, False, False, False, False, False, False, False, False,
    ]


def test_financial_years(spark):
    assert col_values(spark, [1999, 2009, 2023], financial_year, "int") == [199900, 200910, 202324]
    dates = [D(2020, 3, 31), D(2020, 4, 1), D(2000, 1, 1), None]
    assert col_values(spark, dates, financial_year_of_date, "date") == [201920, 202021, 199900, None]


def test_admission_groups(spark):
    assert col_values(spark, ["21", "2A", "11", "31", None, ""], admission_group) == [
        "emergency", "emergency", "elective", "other", "other", "other",
    ]


def test_deprivation_edition(spark):
    rows = [
        (1.0, 200607, D(2006, 5, 1)), (1.0, 200708, None), (1.0, 201011, None), (1.0, 202324, None),
        (1.0, 202223, D(2022, 12, 31)), (1.0, 202223, D(2023, 1, 1)), (1.0, 202223, None), (None, 202324, None),
    ]
    df = spark.createDataFrame(rows, "r float, fy int, d date")
    got = [r[0] for r in df.select(deprivation_version("r", "fy", "d")).collect()]
    assert got == ["IMD04", "IMD07", "IMD10", "IMD19", "IMD10", "IMD19", "IMD10", None]


def test_maternity_type(spark):
    rows = [
        (3, "1", "1", 2, "1"), (3, "2", "1", 5, None), (3, "5", "1", 3, "6"), (3, "1", "1", 6, "2"),
        (3, "1", "1", 1, "1"), (3, "1", None, 2, "1"), (1, "1", "1", 2, "1"), (3, "3", "1", 2, "1"),
        (3, "1", "1", None, "1"),
    ]
    df = spark.createDataFrame(rows, "epistat int, classpat string, delmeth_1 string, epitype int, delplac_1 string")
    got = [r[0] for r in df.select(maternity_episode_type()).collect()]
    assert got == ["3", "1", "4", "2", "9", None, None, None, "9"]


def test_slot_suffix_padding_and_legacy_names(spark):
    assert [conform.pad_slot_suffix(n) for n in ["diag_1", "diag_", "diag_10", "diag2_3"]] == [
        "diag_01", "diag_02", "diag_10", "diag2_03",
    ]
    df = spark.createDataFrame([("a", "b")], "soal string, soam string")
    assert conform.alias_legacy_columns(df, "emergency").columns == ["lsoa01", "msoa01"]
    both = spark.createDataFrame([("a", "b", "c", "d")], "soal string, soam string, lsoa01 string, msoa01 string")
    kept = conform.drop_legacy_geography(conform.alias_legacy_columns(both, "inpatient"))
    assert kept.columns == ["lsoa01", "msoa01"] and kept.first() == ("c", "d")


def _wide(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def test_diagnosis_slots_keep_positions(spark):
    cols = ", ".join(f"diag_{i:02d} string" for i in range(1, 21))
    row = ("1", 201920, "P1", "I219", None, "J449D") + (None,) * 17
    df = _wide(spark, f"epikey string, fyear int, procode3 string, {cols}", [row, row])
    got = sorted(tuple(r) for r in slots.inpatient_diagnoses(df).select("diag_order", "diagnosis").collect())
    assert got == [(1, "I219"), (1, "I219"), (3, "J449"), (3, "J449")]


def test_birth_slot_with_one_field(spark):
    df = spark.createDataFrame([("1", 201920, "P1", 3100)], "epikey string, fyear int, procode3 string, birweit_2 int")
    births = slots.inpatient_births(df).collect()
    assert len(births) == 1
    assert births[0]["birweit"] == 3100 and births[0]["gestat"] is None and births[0]["sexbaby"] is None


def test_emergency_twelfth_slot_needs_parameter(spark):
    df = spark.createDataFrame([("1", 201920, "P1", "X")], "aekey string, fyear int, procode3 string, diag_12 string")
    assert slots.emergency_diagnoses(df).count() == 0
    assert [tuple(r) for r in slots.emergency_diagnoses(df, slots=12).select("diag_order", "diagnosis").collect()] == [(12, "X")]


EPISODE_SCHEMA = (
    "epikey string, fyear int, procode3 string, susspellid string, epistat int, admidate date, "
    "disdate date, dismeth string, epistart date, epiorder int, epiend date"
)


def _episode(key, spell, start=D(2020, 1, 1), order=1, end=D(2020, 1, 2), dismeth="1", epistat=3, fyear=201920):
    return (key, fyear, "P1", spell, epistat, D(2020, 1, 1), D(2020, 1, 5), dismeth, start, order, end)


def test_flag_compares_keys_as_text(spark):
    df = spark.createDataFrame([_episode("9", "S"), _episode("10", "S")], EPISODE_SCHEMA)
    flags = {r["epikey"]: r["last_episode_in_spell"] for r in spells.flag_last_episode(df).collect()}
    assert flags == {"9": True, "10": False}


def test_flag_skips_ineligible_latest_episode(spark):
    rows = [
        _episode("1", "S", start=D(2020, 1, 1)),
        _episode("2", "S", start=D(2020, 1, 3), dismeth="8"),
        _episode("3", "S", start=D(2020, 1, 4), dismeth=None),
        _episode("4", "-1"), _episode("5", None),
    ]
    flags = {r["epikey"]: r["last_episode_in_spell"] for r in spells.flag_last_episode(spark.createDataFrame(rows, EPISODE_SCHEMA)).collect()}
    assert flags == {"1": True, "2": False, "3": False, "4": False, "5": False}


def test_exactly_one_flag_among_copies_of_a_hot_spell(spark):
    # One spell holding most rows, all exact copies, plus other spells.
    rows = [_episode("7", "HOT")] * 500 + [_episode(str(i), f"S{i % 37}", order=i % 5) for i in range(300)]
    df = spark.createDataFrame(rows, EPISODE_SCHEMA).repartition(8)
    flagged = spells.flag_last_episode(df)
    per_spell = flagged.where("last_episode_in_spell").groupBy("susspellid").count()
    assert per_spell.where("count <> 1").count() == 0
    assert per_spell.count() == 38
    assert flagged.count() == 800


STAY_SCHEMA = "susspellid string, person_id_deid string, admidate date, disdate date"


def test_previous_discharge_excludes_the_stay_itself(spark):
    stays = spark.createDataFrame(
        [
            ("A", "p", D(2020, 1, 1), D(2020, 1, 10)),
            ("B", "p", D(2020, 1, 10), D(2020, 1, 10)),   # same-day stay: its own discharge is not a candidate
            ("C", "p", D(2020, 3, 1), D(2020, 2, 20)),    # negative length
            ("D", "p", D(2020, 1, 5), D(2020, 2, 1)),     # discharge after its admission: no candidate before
            ("E", None, D(2020, 1, 1), D(2020, 1, 2)),
        ],
        STAY_SCHEMA,
    )
    got = {r["susspellid"]: (r["previous_stay"], r["previous_disdate"]) for r in linkage.previous_discharge(stays).collect()}
    assert got == {
        "A": (None, None),
        "B": ("A", D(2020, 1, 10)),
        "C": ("D", D(2020, 2, 1)),
        "D": (None, None),
        "E": (None, None),
    }


def test_readmission_window_and_self_exclusion(spark):
    index = spark.createDataFrame(
        [("A", "p", D(2020, 1, 10)), ("B", "p", D(2020, 3, 1)), ("C", "q", D(2020, 1, 1))],
        "susspellid string, person_id_deid string, disdate date",
    )
    later = spark.createDataFrame(
        [("X", "p", D(2020, 2, 9)), ("B", "p", D(2020, 3, 1)), ("Y", "q", D(2020, 2, 1))],
        "susspellid string, person_id_deid string, admidate date",
    )
    got = {r["susspellid"]: r["readmitted"] for r in linkage.readmitted_within(index, later, 30).collect()}
    assert got == {"A": True, "B": False, "C": False}


def test_chains_follow_transfers(spark):
    stays = spark.createDataFrame(
        [
            ("S1", "p", D(2020, 1, 1), D(2020, 1, 5)),
            ("S2", "p", D(2020, 1, 6), D(2020, 1, 9)),    # next day: linked
            ("S3", "p", D(2020, 1, 20), D(2020, 1, 21)),  # gap: new chain
            ("S4", "p", D(2020, 1, 20), D(2020, 1, 18)),  # inverted, same admission day as S3: linked to S3
            ("S5", None, D(2020, 1, 1), D(2020, 1, 2)),
            ("T1", "q", D(2019, 12, 1), D(2020, 3, 2)),   # long stay reaching into March
            ("T2", "q", D(2020, 2, 10), D(2020, 2, 11)),  # inside it
            ("T3", "q", D(2020, 3, 3), D(2020, 3, 4)),    # the day after T1 ends: linked across months
            ("T4", "q", D(2020, 5, 1), D(2020, 5, 1)),
        ],
        STAY_SCHEMA,
    )
    got = {r["susspellid"]: (r["chain_id"], r["chain_size"]) for r in linkage.continuous_chains(stays).collect()}
    assert got == {
        "S1": ("S1", 2), "S2": ("S1", 2), "S3": ("S3", 2), "S4": ("S3", 2), "S5": ("S5", 1),
        "T1": ("T1", 3), "T2": ("T1", 3), "T3": ("T1", 3), "T4": ("T4", 1),
    }
