"""Doses that count, coverage and exposures on small registries made up for the tests."""

import random
from datetime import UTC, date, datetime, timedelta

from tests.builders import registry
from vaxspark.operators import protection

D = date
VACCINES = [dict(id_vaccine=1, name="A", min_age_months=1, max_age_months=24), dict(id_vaccine=2, name="B"), dict(id_vaccine=3, name="no steps")]
STEPS = [
    dict(id_scheme=1, vaccine_id=1, dose_number="first", ideal_age_months=2, min_interval_days=None),
    dict(id_scheme=2, vaccine_id=1, dose_number="second", ideal_age_months=4, min_interval_days=28),
    dict(id_scheme=3, vaccine_id=2, dose_number="one", ideal_age_months=1, min_interval_days=0),
    dict(id_scheme=4, vaccine_id=2, dose_number="two", ideal_age_months=1, min_interval_days=0),
]


def child(key, born):
    return dict(patient_id=key, first_name="n", last_name="l", birth_date=born)


def dose(key, patient, vaccine, day):
    return dict(record_id=key, patient_id=patient, vaccine_id=vaccine, applied_date=day)


def test_doses_that_count(spark):
    doses = [
        dose(1, 1, 1, D(2024, 1, 20)), dose(2, 1, 1, D(2024, 3, 1)), dose(3, 1, 1, D(2024, 3, 1)), dose(4, 1, 1, D(2024, 3, 28)),
        dose(5, 1, 1, D(2024, 3, 29)), dose(6, 1, 1, D(2024, 3, 29)), dose(7, 1, 2, D(2023, 12, 30)), dose(8, 1, 3, D(2024, 3, 1)),
        dose(9, None, 1, D(2024, 3, 1)), dose(10, 1, None, D(2024, 3, 1)), dose(11, 2, 1, D(2024, 3, 1)),
        *(dose(k, 1, 2, D(2024, 5, 5)) for k in range(20, 60)),
    ]
    r = registry(spark, patients=[child(1, D(2023, 12, 31)), child(2, D(2020, 1, 1))], vaccines=VACCINES, schedule_steps=STEPS, doses=doses)
    got = {x.record_id: x.dose_label if x.valid else x.reason for x in protection.dose_validity_audit(r).collect()}
    assert got == {
        1: "too_young", 2: "first", 3: "too_soon", 4: "too_soon", 5: "second", 6: "schedule_complete", 7: "before_birth", 8: "schedule_complete",
        9: "unknown_patient", 10: "unknown_vaccine", 11: "too_old", 20: "one", 21: "two", **dict.fromkeys(range(22, 60), "schedule_complete"),
    }


def test_coverage_over_time(spark):
    doses = [dose(1, 1, 1, D(2024, 3, 1)), dose(2, 1, 1, D(2024, 6, 30)), dose(3, 9, 1, D(2024, 3, 1)), dose(4, 2, 2, D(2020, 1, 1)), dose(5, 2, 2, D(2024, 5, 1))]
    r = registry(spark, patients=[child(1, D(2023, 12, 31)), child(2, D(2022, 5, 1))], vaccines=VACCINES, schedule_steps=STEPS, doses=doses)
    got = {(x.vaccine_id, x.month.month): (x.children, x.up_to_date) for x in protection.coverage_trend(r, D(2024, 2, 2), D(2024, 7, 1)).collect()}
    # Child 1 has its first step due on 29 February and the second on 30 April; child 2 turns 25 months on 1 June.
    assert [got[1, m] for m in range(3, 8)] == [(2, 0), (2, 1), (2, 0), (1, 0), (1, 1)]
    assert [got[2, m] for m in range(3, 8)] == [(2, 0), (2, 0), (2, 0), (2, 1), (2, 1)]
    assert len(got) == 10
    assert protection.coverage_trend(r, D(2024, 2, 2), D(2024, 2, 20)).count() == 0 == protection.coverage_trend(r, D(2024, 3, 2), D(2024, 2, 1)).count()


def test_exposures_equal_brute_force(spark):
    pick, start = random.Random(3), datetime(2024, 5, 1, 22, tzinfo=UTC)
    beacons = [dict(id_beacon=k, uuid="u", major=1, minor=k, lugar=[None, "x", "y"][k % 3], patient_id=k // 3) for k in range(36)]
    events = [
        dict(event_id=k, uuid="u", major=1, minor=pick.randrange(40), scanned_at=start + timedelta(minutes=pick.randrange(600)), received_at=start)
        for k in range(300)
    ]
    doses = [dose(k, pick.randrange(12), 1, D(2024, 5, pick.randint(1, 3))) for k in range(20)]
    r = registry(spark, patients=[child(k, D(2023, 1, 1)) for k in range(12)], beacons=beacons, scan_events=[*events, events[0]], doses=doses)
    cases = spark.createDataFrame([(1,), (1,), (None,), (5,), (99,)], "patient_id long")
    seen = [(e["event_id"], b["patient_id"], b["lugar"], e["scanned_at"]) for e in events for b in beacons if b["minor"] == e["minor"] and b["lugar"]]
    for minutes in (0, 7, 60):
        want = {}
        for event, patient, place, at in seen:
            met = {c for _, c, p, t in seen if c in (1, 5) and p == place and timedelta(0) <= at - t <= timedelta(minutes=minutes)}
            if met and patient not in (1, 5) and at.date() <= D(2024, 5, 2):
                want.setdefault(patient, []).append((at, event, met))
        got = protection.exposure_contacts(r, cases, D(2024, 5, 1), D(2024, 5, 2), minutes, 1).collect()
        assert {(x.patient_id, x.exposures, x.cases_met, x.doses_before) for x in got} == {
            (p, len(m), len(set().union(*(x[2] for x in m))), sum(d["patient_id"] == p and d["applied_date"] < min(m)[0].date() for d in doses)) for p, m in want.items()
        }
        assert {x.patient_id: x.first_exposed_at.astimezone(UTC) for x in got} == {p: min(m)[0] for p, m in want.items()}
