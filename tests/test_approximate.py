"""Approximate jobs, checked against exact answers within their stated tolerance."""

import math

import pytest

from careweave.plans import reports, spells

from oracle import duckdb_frame

STAY_LENGTHS = """
WITH e AS (
  SELECT *, coalesce(epistat = 3 AND admidate IS NOT NULL AND disdate IS NOT NULL AND dismeth IS NOT NULL
                     AND dismeth <> '8' AND susspellid IS NOT NULL AND susspellid <> '-1', false) AS eligible
  FROM inpatient_episodes),
r AS (
  SELECT *, row_number() OVER (PARTITION BY CASE WHEN eligible THEN susspellid END
    ORDER BY epistart DESC NULLS LAST, epiorder DESC NULLS LAST, epiend DESC NULLS LAST,
             epikey DESC, fyear DESC, procode3 DESC) AS rn
  FROM e)
SELECT fyear, procode3, CAST(disdate - admidate AS INTEGER) AS los
FROM r WHERE eligible AND rn = 1
"""


def _rank_ok(values, value, q):
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return bool(ranks) and any(abs(r - target) <= tol for r in ranks)


@pytest.mark.parametrize("sample", ["sf_medium", "odd_dir"])
def test_length_of_stay_quantiles_within_rank_tolerance(spark, request, sample):
    root = request.getfixturevalue(sample)
    lengths = duckdb_frame(root, STAY_LENGTHS)
    groups = {k: sorted(g.los.tolist()) for k, g in lengths.groupby(["fyear", "procode3"])}
    result = spells.length_of_stay_quantiles(spark, root).collect()
    assert len(result) == len(groups)
    for row in result:
        values = groups[(row.fyear, row.procode3)]
        assert row.stays == len(values)
        assert _rank_ok(values, row.p50_los, 0.5)
        assert _rank_ok(values, row.p90_los, 0.9)


EXACT_PATIENTS = """
WITH e AS (
  SELECT 'apc' AS dataset, fyear, person_id_deid FROM inpatient_episodes
  UNION ALL SELECT 'opa', fyear, person_id_deid FROM outpatient_appointments
  UNION ALL SELECT 'aae', fyear, person_id_deid FROM emergency_attendances)
SELECT dataset, fyear, count(*) AS rows, count(DISTINCT person_id_deid) AS patients FROM e GROUP BY ALL
"""


@pytest.mark.parametrize("sample", ["sf_medium", "odd_dir"])
def test_distinct_patients_within_three_percent(spark, request, sample):
    root = request.getfixturevalue(sample)
    exact = {(r.dataset, r.fyear): (r.rows, r.patients) for r in duckdb_frame(root, EXACT_PATIENTS).itertuples()}
    result = reports.distinct_patients_approx(spark, root).collect()
    assert len(result) == len(exact)
    for row in result:
        rows, patients = exact[(row.dataset, row.fyear)]
        assert row.rows == rows
        if patients < 1000:
            assert row.patients == patients
        else:
            assert abs(row.patients - patients) <= 0.03 * patients


def test_distinct_patients_large_group_is_estimated(spark, scratch):
    # Made-up tables: one year with 20,000 people over 50,000 rows, one small year.
    import os

    big = spark.range(0, 50000).selectExpr("201920 AS fyear", "concat('p', cast(id % 20000 AS string)) AS person_id_deid")
    small = spark.range(0, 300).selectExpr("201819 AS fyear", "concat('p', cast(id % 120 AS string)) AS person_id_deid")
    for name in ("inpatient_episodes", "outpatient_appointments", "emergency_attendances"):
        big.unionByName(small).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    result = {(r.dataset, r.fyear): (r.rows, r.patients) for r in reports.distinct_patients_approx(spark, scratch).collect()}
    for dataset in ("apc", "opa", "aae"):
        rows, patients = result[(dataset, 201920)]
        assert rows == 50000 and abs(patients - 20000) <= 0.03 * 20000
        assert result[(dataset, 201819)] == (300, 120)
