"""Hand-worked non-attendance rates and legacy area columns."""

from careweave.plans import reports
from careweave.sources import extracts

from oracle import assert_same_rows, duckdb_frame, sql_text


def test_cancelled_and_unknown_appointments_do_not_count(spark, scratch):
    codes = ["3", "7", "5", "6", "6", "2", None, " 3"]
    rows = [(201920, "RA1", "100", code) for code in codes] + [(201920, "RA1", None, "5")]
    frame = spark.createDataFrame(rows, "fyear int, procode3 string, tretspef string, attended string")
    frame.write.parquet(f"{scratch}/outpatient_appointments.parquet")
    found = {tuple(row) for row in reports.outpatient_did_not_attend_rate(spark, scratch).collect()}
    assert found == {(201920, "RA1", "100", 5, 2, 0.4), (201920, "RA1", None, 1, 0, 0.0)}


def test_rates_match_their_sql(spark, sf_small):
    sql = sql_text(reports.__name__, "outpatient_did_not_attend_rate")
    assert_same_rows(reports.outpatient_did_not_attend_rate(spark, sf_small), duckdb_frame(sf_small, sql))


def test_soam_is_dropped_only_beside_soal(spark):
    headers = [("apc_201314/h.txt", "soal|soam|lsoa01|msoa01"), ("apc_201213/h.txt", "soam|msoa01")]
    named = extracts.parse_headers(spark.createDataFrame(headers, "path string, header string"))
    dropped = {(r.fyear, r.column_name) for r in named.where("dropped").collect()}
    assert dropped == {(201314, "soal"), (201314, "soam")}
