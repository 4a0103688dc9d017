"""The readmission model fits all discharges, and its counts equal a plain count."""

import numpy as np
import pytest

from careweave.operators import spells
from careweave.plans import outcomes
from careweave.sources import tables


@pytest.mark.parametrize("sample", ["sf_small", "odd_dir"])
def test_risk_and_prior_emergencies(spark, request, sample):
    root = request.getfixturevalue(sample)
    found = outcomes.emergency_readmission_risk(spark, root).toPandas().set_index("susspellid")
    stays = spells.last_episodes(tables.read_inpatient(spark, root), ["person_id_deid", "admidate", "admimeth"]).toPandas()
    stays = stays[stays.person_id_deid.notna()]
    assert found.index.is_unique and set(found.index) == set(stays.susspellid)
    assert found.risk.mean() == pytest.approx(found.readmitted.mean(), abs=1e-5)
    urgent = stays[stays.admimeth.fillna("").str.startswith("2")]
    for person, own in stays.groupby("person_id_deid"):
        starts = np.array([d.toordinal() for d in urgent[urgent.person_id_deid == person].admidate])
        for stay, day in zip(own.susspellid, own.admidate):
            ago = day.toordinal() - starts
            assert found.prior_emergencies[stay] == ((ago >= 1) & (ago <= 365)).sum()
