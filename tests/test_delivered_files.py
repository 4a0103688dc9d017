"""Text deliveries with quoted fields: values, line numbers and records set aside. All records are made up."""

import os

import pytest
from pyspark.sql import functions as F

from careweave.plans.delivered_files import load_delivery
from careweave.session import session_conf
from careweave.sources import extracts


def _deliver(root, folder, header, records):
    os.makedirs(f"{root}/{folder}/data")
    with open(f"{root}/{folder}/{folder}_headers.txt", "w") as out:
        out.write(header + "\n")
    with open(f"{root}/{folder}/data/part.txt", "w") as out:
        out.write("".join(record + "\n" for record in records))


@pytest.mark.parametrize(("sep", "fyear"), [("|", 200910), (",", 201920)])
def test_quoted_fields(spark, sep, fyear):
    cases = {
        f'"a{sep}b"{sep}c': [f"a{sep}b", "c"],
        f'{sep}"say ""no"""{sep}': ["", 'say "no"', ""],
        f'"{sep}': ['"', ""],
        '""': [""],
        "": [""],
        f'5" wide{sep}"x"': ['5" wide', "x"],
        '"' + '""' * 20_000 + '"': ['"' * 20_000],
    }
    rows = spark.createDataFrame([(line,) for line in cases], "line string")
    split = rows.select("line", F.transform(extracts.split_fields(F.col("line"), F.lit(fyear), quoted=True), extracts.unquoted).alias("found"))
    assert {r.line: r.found for r in split.collect()} == cases


def test_line_numbers_of_files_read_in_many_blocks(spark, scratch):
    for name, size in (("ae_200809", 5000), ("ae_200910", 3)):
        _deliver(scratch, name, "aekey", [str(n) for n in range(1, size + 1)])
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "10"}):
        lines = extracts.read_data_files(spark, scratch, ["*"])
        assert lines.count() == 5003 and lines.where("line_no != cast(line as int)").count() == 0


def test_records_load_or_are_set_aside(spark, scratch):
    _deliver(scratch, "ae_200910", "aekey|procode3|arrivaldate", ['"1"|"RA|"|"2009-05-06"', '"2"|"RB"', '"3"|""|"2009-02-30"', '4|RC|'])
    _deliver(scratch, "opa_201920", "attendkey,procode3", ['"5","R,D"', '"6","RE","more"'])
    store = f"{scratch}/store"
    found = {(r.record_key, r.procode3, r.line_no, r.reason, r.column_name) for r in load_delivery(spark, scratch, store).collect()}
    assert found == {
        ("1", "RA|", 1, None, None), ("2", "RB", 2, "short", None), ("3", None, 3, "bad_value", "arrivaldate"),
        ("4", "RC", 4, None, None), ("5", "R,D", 1, None, None), ("6", "RE", 2, "long", None),
    }
    attendances = spark.read.parquet(f"{store}/aae")
    assert dict(attendances.dtypes)["arrivaldate"] == "date"
    assert sorted(r.aekey for r in attendances.collect()) == ["1", "4"]
    assert spark.read.parquet(f"{store}/quarantine").count() == 3
