"""Person linkage on skewed, randomly generated stays, checked against brute force.

One made-up person holds most of the stays (many per month, with same-day,
inverted and long stays); the rest are spread over many people. Stay ids and
person ids are invented for the test.
"""

import datetime
import random

import pytest

from careweave.operators import linkage

D0 = datetime.date(2019, 1, 1)


def make_stays(seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(600):
        person = "HOT" if i < 400 else (None if i % 37 == 0 else f"P{i % 60}")
        adm = D0 + datetime.timedelta(days=rnd.randint(0, 700))
        kind = rnd.random()
        if kind < 0.1:
            dis = adm - datetime.timedelta(days=rnd.randint(1, 5))  # inverted
        elif kind < 0.3:
            dis = adm  # same day
        elif kind < 0.35:
            dis = adm + datetime.timedelta(days=rnd.randint(40, 200))  # long stay
        else:
            dis = adm + datetime.timedelta(days=rnd.randint(0, 9))
        rows.append((f"S{i:04d}", person, adm, dis))
    return rows


def brute_previous(rows):
    out = {}
    for s, p, adm, dis in rows:
        best = None
        if p is not None:
            for s2, p2, adm2, dis2 in rows:
                if p2 == p and s2 != s and dis2 <= adm and (best is None or (dis2, s2) > best):
                    best = (dis2, s2)
        out[s] = (best[1], best[0]) if best else (None, None)
    return out


def brute_readmitted(rows, days=30):
    out = {}
    for s, p, adm, dis in rows:
        if p is None:
            continue
        out[s] = any(
            p2 == p and s2 != s and dis <= adm2 <= dis + datetime.timedelta(days=days)
            for s2, p2, adm2, dis2 in rows
        )
    return out


def brute_chains(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, p, adm, dis in rows:
        for s2, p2, adm2, dis2 in rows:
            if p is not None and p2 == p and s2 != s and adm <= adm2 <= dis + datetime.timedelta(days=1):
                parent[find(s)] = find(s2)
    groups = {}
    for s, *_ in rows:
        groups.setdefault(find(s), []).append(s)
    out = {}
    for members in groups.values():
        for s in members:
            out[s] = (min(members), len(members))
    return out


SCHEMA = "susspellid string, person_id_deid string, admidate date, disdate date"


@pytest.mark.parametrize("seed", [1, 2])
def test_previous_discharge_matches_brute_force(spark, seed):
    rows = make_stays(seed)
    got = linkage.previous_discharge(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.susspellid: (r.previous_stay, r.previous_disdate) for r in got} == brute_previous(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_readmissions_match_brute_force(spark, seed):
    rows = make_stays(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    index = df.where("person_id_deid IS NOT NULL").select("susspellid", "person_id_deid", "disdate")
    later = df.select("susspellid", "person_id_deid", "admidate")
    got = linkage.readmitted_within(index, later, 30).collect()
    assert {r.susspellid: r.readmitted for r in got} == brute_readmitted(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_chains_match_brute_force(spark, seed):
    rows = make_stays(seed)
    got = linkage.continuous_chains(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.susspellid: (r.chain_id, r.chain_size) for r in got} == brute_chains(rows)
