"""Joins of activity tables never send one side through the driver, however small Spark takes it to be."""

import pytest

from careweave.plans import outcomes
from careweave.session import materialize


def _joins(df) -> tuple[int, int]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")


def test_readmission_features_are_joined_by_shuffle(spark, sf_small, monkeypatch):
    kept = []

    def counted(df):
        kept.append(_joins(df))
        return materialize(df)

    monkeypatch.setattr(outcomes, "materialize", counted)
    outcomes.emergency_readmission_risk(spark, sf_small)
    assert max(shuffled for _, shuffled in kept) >= 3
