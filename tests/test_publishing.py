"""Published dose counts on registries made up for the tests."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import product

import pytest

from tests.builders import registry
from vaxspark.operators import publishing

VACCINES = [dict(id_vaccine=1, name="A"), dict(id_vaccine=2, name="B"), dict(id_vaccine=3, name="B"), dict(id_vaccine=4, name="C")]


def counts(doses, first, last):
    """Doses and children of every combination, by going through all doses."""
    names, cells = {v["id_vaccine"]: v["name"] for v in VACCINES}, {}
    for d in doses:
        if d["clinic_location"] and d["vaccine_id"] in names and first <= d["applied_date"] <= last:
            for cell in product((d["clinic_location"], None), (names[d["vaccine_id"]], None), (d["applied_date"].year, None)):
                cells.setdefault(cell, []).append(d["patient_id"])
    return {cell: (len(p), len(set(p) - {None})) for cell, p in cells.items()}


def sums(cell):
    return [(i, *cell[:i], *cell[i + 1:]) for i in range(3)]


@pytest.mark.parametrize("seed, rows, min_group", [(1, 2500, 10), (2, 2500, 14), (3, 400, 3), (4, 3, 10), (5, 2500, 0), (6, 0, 10)])
def test_small_groups_cannot_be_worked_out(spark, seed, rows, min_group):
    pick = random.Random(seed)
    places = [None, "", " ", "hot", "hot", "hot", *"abcdefgh"]
    doses = [
        dict(record_id=k, patient_id=pick.choice([None, *range(200)]), vaccine_id=pick.choice([None, 1, 1, 1, 2, 3, 4, 9]),
             clinic_location=pick.choice(places), applied_date=date(2021, 6, 1) + timedelta(days=pick.randrange(1200)))
        for k in range(rows)
    ]
    first, last = date(2021, 7, 1), date(2024, 6, 30)
    got = {(x.zone_name, x.vaccine_name, x.year): x for x in publishing.public_dose_cube(registry(spark, vaccines=VACCINES, doses=doses), first, last, min_group).collect()}
    want = counts(doses, first, last)
    assert {c: x.small for c, x in got.items()} == {c: children < min_group for c, (_, children) in want.items()}
    assert all(x.doses_applied in (None, want[c][0]) for c, x in got.items())

    withheld = {c for c, x in got.items() if x.doses_applied is None}
    assert withheld >= {c for c, x in got.items() if x.small}
    per_sum = Counter(s for c in withheld for s in sums(c))
    assert 1 not in per_sum.values()
    # Each of the others is one of only two in some sum.
    assert all(any(per_sum[s] == 2 for s in sums(c)) for c in withheld if not got[c].small)
