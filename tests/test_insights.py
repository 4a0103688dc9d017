"""Value drift and forecasts against plain computations of the same definitions."""

import numpy as np
import pandas as pd
import pytest

from careweave.plans import insights, reports
from careweave.sources import tables


@pytest.mark.parametrize("sample", ["sf_small", "odd_dir"])
def test_value_drift(spark, request, sample):
    root = request.getfixturevalue(sample)
    table = tables.read_emergency(spark, root)
    rows = table.toPandas()
    found = {(r.column_name, r.fyear): r for r in insights.value_drift(table, "t").collect()}
    columns = [c for c, kind in table.dtypes if kind == "string" and c not in insights.IDENTIFIERS]
    years = sorted(rows.fyear.unique())
    assert set(found) == {(c, y) for c in columns for y in years[1:]}
    for column in columns:
        shares = {y: part[column].astype(object).where(part[column].notna(), None).value_counts(normalize=True, dropna=False).to_dict() for y, part in rows.groupby("fyear")}
        shares = {y: {None if pd.isna(k) else k: v for k, v in s.items()} for y, s in shares.items()}
        for before, year in zip(years, years[1:]):
            row, a, b = found[column, year], shares[before], shares[year]
            changes = {v: abs(a.get(v, 0) - b.get(v, 0)) for v in a.keys() | b.keys()}
            assert row.previous_fyear == before and row.shift == pytest.approx(sum(changes.values()) / 2)
            assert (row.new_values, row.lost_values) == (len(b.keys() - a.keys()), len(a.keys() - b.keys()))
            assert row.top_change == pytest.approx(max(changes.values())) == changes[row.top_value]


def test_forecast_minimises_the_penalised_error():
    counts = np.random.default_rng(5).poisson(20, 31).astype(float)
    t = np.arange(-30, 1)
    rows = np.zeros((31, 14))
    rows[:, 0], rows[:, 1] = 1, t / 12
    rows[np.arange(31), 2 + (t + 2) % 12] = 1
    scale = np.sqrt(0.97 ** -t.astype(float))
    penalties = np.hstack([np.zeros((13, 1)), np.eye(13)])
    b = np.linalg.lstsq(np.vstack([rows * scale[:, None], penalties]), np.concatenate([counts * scale, np.zeros(13)]), rcond=None)[0]
    expected = [max(b[0] + b[1] * k / 12 + b[2 + (k + 2) % 12], 0) for k in range(1, 13)]
    assert insights.fit_months(counts, 2) == pytest.approx(expected)


def test_forecast_series(spark, sf_small):
    found = insights.monthly_activity_forecast(spark, sf_small).toPandas()
    counts = reports.monthly_activity_by_provider(spark, sf_small).toPandas()
    last = {label: tables.read_table(spark, sf_small, name).agg({"fyear": "max"}).first()[0] // 100 + 1 for label, name in reports.ACTIVITY}
    known = {(r.dataset, r.procode3, r.month): r.rows for r in counts.itertuples()}
    started = {}
    for (dataset, provider, month) in known:
        if (month.year, month.month) <= (last[dataset], 3):
            started[dataset, provider] = min(month, started.get((dataset, provider), month))
    assert len(found) == 12 * len(started) and (found.forecast >= 0).all()
    for row in found.itertuples():
        before = row.month.replace(year=row.month.year - 1)
        expected = known.get((row.dataset, row.procode3, before), 0) if before >= started[row.dataset, row.procode3] else None
        assert (None if pd.isna(row.year_before) else row.year_before) == expected
    assert found.month.min().month == 4


@pytest.mark.parametrize("few", [0, 1])
def test_published_counts_do_not_depend_on_how_ids_are_spread(spark, sf_small, monkeypatch, few):
    expected = insights.publishable_activity_tables(spark, sf_small).collect()
    monkeypatch.setattr(insights, "FEW_PLACES", few)
    found = insights.publishable_activity_tables(spark, sf_small).collect()
    assert sorted(found, key=repr) == sorted(expected, key=repr)
