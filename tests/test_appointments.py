"""Family visits and appointment risks on registries made up for the tests."""

import random
from calendar import monthrange
from datetime import date, timedelta

import duckdb

from tests.builders import registry
from vaxspark import jobs
from vaxspark.operators import appointments

D = date
VACCINES = [
    dict(id_vaccine=1, name="A", min_age_months=2, max_age_months=24), dict(id_vaccine=2, name="B", max_age_months=7),
    dict(id_vaccine=3, name="B"), dict(id_vaccine=4, name="no steps"),
]
STEPS = [
    dict(id_scheme=k, vaccine_id=v, dose_number=f"{v}-{k}", ideal_age_months=age, min_interval_days=wait)
    for k, (v, age, wait) in enumerate([(1, 2, None), (1, 4, 28), (1, 4, 0), (2, 0, None), (2, 6, 60), (3, 12, 10), (9, 1, 1)], 1)
]


def months_old(day, born):
    return (day.year - born.year) * 12 + day.month - born.month - (day.day < born.day)


def months_later(day, months):
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return D(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


def one_by_one(tables, as_of, until, window):
    """The plan worked out day by day and child by child."""
    links, registered = {}, {g["guardian_id"] for g in tables["guardians"]}
    for link in sorted(tables["guardianships"], key=lambda x: x["relation_id"]):
        links.setdefault(link["patient_id"], link["guardian_id"])
    groups = {}
    for child in tables["patients"]:
        guardian = links.get(child["patient_id"])
        groups.setdefault(("guardian", guardian) if guardian in registered else ("alone", child["patient_id"]), []).append(child)
    plan = {}
    for (kind, key), children in groups.items():
        family, open_doses = min(c["patient_id"] for c in children), []
        for child in children:
            for vaccine in VACCINES:
                steps = sorted((s for s in STEPS if s["vaccine_id"] == vaccine["id_vaccine"]), key=lambda s: (s["ideal_age_months"], s["id_scheme"]))
                given = [d["applied_date"] for d in tables["doses"] if (d["patient_id"], d["vaccine_id"]) == (child["patient_id"], vaccine["id_vaccine"])]
                if len(given) >= len(steps):
                    continue
                step, day = steps[len(given)], max(as_of, months_later(child["birth_date"], steps[len(given)]["ideal_age_months"]))
                while day <= until:
                    age = months_old(day, child["birth_date"])
                    in_age = vaccine.get("min_age_months", -999) <= age <= vaccine.get("max_age_months", 999)
                    if in_age and not (given and step["min_interval_days"] and (day - max(given)).days < step["min_interval_days"]):
                        open_doses.append((day, child["patient_id"], vaccine["id_vaccine"], step["dose_number"]))
                        break
                    day += timedelta(days=1)
        while open_doses:
            start = min(open_doses)[0]
            visit = [d for d in open_doses if (d[0] - start).days <= window]
            open_doses = [d for d in open_doses if d not in visit]
            plan[family, max(visit)[0]] = (key if kind == "guardian" else None, sorted(d[1:] for d in visit))
    return plan


def test_family_visits_equal_one_by_one(spark):
    pick = random.Random(5)
    any_day = lambda first, days: first + timedelta(days=pick.randrange(days))
    births = [D(2024, 1, 31), D(2024, 2, 29), D(2023, 8, 31), D(2030, 1, 1)]
    tables = dict(
        patients=[dict(patient_id=k, first_name="n", last_name="l", birth_date=births[k] if k < 4 else any_day(D(2022, 6, 1), 900)) for k in range(60)],
        guardians=[dict(guardian_id=k) for k in range(1, 15)],
        # Guardian 1 has a third of all children; some links name nobody or someone unknown.
        guardianships=[dict(relation_id=k, patient_id=pick.choice([None, *range(64)]), guardian_id=pick.choice([None, 1, 1, 1, *range(1, 18)])) for k in range(90)],
        doses=[dict(record_id=k, patient_id=pick.choice([None, *range(62)]), vaccine_id=pick.choice([None, 1, 1, 2, 3, 4, 9]), applied_date=any_day(D(2024, 1, 1), 260)) for k in range(150)],
    )
    r = registry(spark, vaccines=VACCINES, schedule_steps=STEPS, **tables)
    for window in (0, 28, 400):
        got = appointments.family_visit_plan(r, D(2024, 7, 1), D(2024, 12, 31), window).collect()
        want = one_by_one(tables, D(2024, 7, 1), D(2024, 12, 31), window)
        assert {(x.family_id, x.visit_date): (x.guardian_id, [tuple(d) for d in x.doses]) for x in got} == want
        assert len(got) == len(want)


def test_empty_registry(spark):
    r = registry(spark)
    assert appointments.family_visit_plan(r, D(2024, 7, 1), D(2024, 12, 31), 7).count() == 0
    assert appointments.missed_appointment_risk(r, D(2024, 7, 1)).count() == 0


def test_risk_without_any_past_is_even(spark):
    child = dict(patient_id=1, first_name="n", last_name="l", birth_date=D(2024, 1, 1))
    r = registry(spark, patients=[child], vaccines=VACCINES, schedule_steps=STEPS, doses=[dict(record_id=1, patient_id=1, vaccine_id=1, applied_date=D(2024, 6, 20))])
    assert [tuple(x) for x in appointments.missed_appointment_risk(r, D(2024, 7, 1)).collect()] == [(1, 1, D(2024, 7, 18), 0.5)]


def test_risk_beats_a_constant_and_ignores_the_future(spark, sf001):
    """Judged by the doses that were given later, which the estimate never reads."""
    from vaxspark.operators.schedule import next_appointments
    from vaxspark.sources.registry import load

    r = load(spark, sf001)
    for as_of in (jobs.AS_OF, D(2024, 10, 1)):
        earlier = r.replace(doses=r.doses.where(r.doses.applied_date < as_of))
        got = appointments.missed_appointment_risk(r, as_of).toPandas()
        listed = {(x.patient_id, x.vaccine_id, x.appointment_date) for x in next_appointments(earlier, as_of).collect()}
        assert set(got[["patient_id", "vaccine_id", "appointment_date"]].itertuples(index=False, name=None)) == listed and len(got) == len(listed)
        assert got.risk.between(0, 1).all()
        con = duckdb.connect()
        con.register("risk", got)
        error, constant = con.execute(f"""
            WITH judged AS (
              SELECT risk, CAST(NOT EXISTS (
                SELECT 1 FROM read_parquet('{sf001}/doses.parquet') d
                WHERE d.patient_id = risk.patient_id AND d.vaccine_id = risk.vaccine_id
                  AND d.applied_date BETWEEN DATE '{as_of}' AND CAST(appointment_date AS DATE) + 30) AS INT) AS missed
              FROM risk WHERE CAST(appointment_date AS DATE) <= DATE '{as_of}' + 90)
            SELECT avg((risk - missed) ** 2), var_pop(missed) FROM judged""").fetchone()
        assert error <= 0.8 * constant
