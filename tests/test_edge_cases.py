"""Hand-built edge cases for the registry rules. Every name, id, token and
identifier below is made up for the tests."""

import datetime as dt
from decimal import Decimal

from tests.builders import registry, table
from vaxspark.operators import directory, reports, schedule

D = dt.date


def test_completed_ages(spark):
    r = registry(spark, patients=[
        {"patient_id": 1, "first_name": "A", "last_name": "B", "birth_date": D(2020, 1, 31)},
        {"patient_id": 2, "first_name": "A", "last_name": "B", "birth_date": D(2016, 2, 29)},
        {"patient_id": 3, "first_name": "A", "last_name": "B", "birth_date": D(2030, 1, 1)},
    ])
    got = {x.patient_id: (x.age_months, x.age_years) for x in directory.patient_ages(r, D(2020, 2, 29)).collect()}
    assert got[1] == (0, 0) and got[3] == (0, 0)
    got = {x.patient_id: x.age_months for x in directory.patient_ages(r, D(2017, 2, 28)).collect()}
    assert got[2] == 11


def _dose_registry(spark, doses, vaccines=None, steps=None, staff=None):
    return registry(
        spark,
        patients=[{"patient_id": 1, "first_name": "A", "last_name": "B", "birth_date": D(2020, 1, 15)},
                  {"patient_id": 2, "first_name": "C", "last_name": "D", "birth_date": D(2020, 1, 15)}],
        vaccines=vaccines or [{"id_vaccine": 7, "name": "V", "inventory": None}],
        schedule_steps=steps or [
            {"id_scheme": 1, "vaccine_id": 7, "dose_number": "D1", "ideal_age_months": 0, "min_interval_days": 0},
            {"id_scheme": 2, "vaccine_id": 7, "dose_number": "D2", "ideal_age_months": 2, "min_interval_days": 30},
            {"id_scheme": 3, "vaccine_id": 7, "dose_number": "D3", "ideal_age_months": 4, "min_interval_days": None},
        ],
        staff=staff or [{"worker_id": 5}],
        doses=doses,
    )


def _requests(spark, rows):
    return table(spark, "dose_requests", [
        {"request_id": i, "patient_id": p, "vaccine_id": v, "worker_id": w, "request_date": d,
         "received_at": dt.datetime(2024, 1, 1)} for i, p, v, w, d in rows])


def test_sequence_ties_and_repeated_labels(spark):
    r = _dose_registry(spark, [], steps=[
        {"id_scheme": 5, "vaccine_id": 7, "dose_number": "R", "ideal_age_months": 24, "min_interval_days": 0},
        {"id_scheme": 4, "vaccine_id": 7, "dose_number": "R", "ideal_age_months": 12, "min_interval_days": 0},
        {"id_scheme": 3, "vaccine_id": 7, "dose_number": "A", "ideal_age_months": 12, "min_interval_days": 0},
    ])
    got = {x.id_scheme: x.step_position for x in schedule.dose_sequence(r).collect()}
    assert got == {3: 1, 4: 2, 5: 3}
    missing = schedule.missing_doses(r).filter("patient_id = 1").first()
    assert missing.missing_dose_numbers == ["A", "R", "R"] and missing.missing_doses == 3


def test_more_doses_than_steps_and_labels(spark):
    r = _dose_registry(spark, [
        {"record_id": i, "patient_id": 1, "vaccine_id": 7, "applied_date": D(2024, 1, i), "dose_applied": "Otra"}
        for i in range(1, 5)
    ])
    # complete by count, empty by label
    status = schedule.vaccine_status(r).first()
    assert status.doses_applied == 4 and status.next_date is None
    missing = schedule.missing_doses(r).filter("patient_id = 1").first()
    assert missing.missing_dose_numbers == ["D1", "D2", "D3"] and missing.applied_doses == 4


def test_next_date_equal_to_day(spark):
    r = _dose_registry(spark, [
        {"record_id": 1, "patient_id": 1, "vaccine_id": 7, "applied_date": D(2024, 1, 1), "dose_applied": "D2"},
    ])
    # by label: D2's interval 30 days after the dose; by count: step 2 (interval 30) after the latest date
    assert schedule.upcoming_doses(r, D(2024, 1, 31)).count() == 0
    assert schedule.next_appointments(r, D(2024, 1, 31)).count() == 1
    assert schedule.overdue_doses(r, D(2024, 1, 31)).count() == 0
    late = schedule.overdue_doses(r, D(2024, 2, 2)).first()
    assert late.days_overdue == 2


def test_zone_tiers(spark):
    doses = []
    rid = 0
    for zone, n in [("z3", 3), ("z4", 4), ("z9", 9), ("z10", 10), ("z19", 19), ("z20", 20), ("z39", 39), ("z40", 40),
                    (None, 5), ("", 4)]:
        for i in range(n):
            rid += 1
            doses.append({"record_id": rid, "patient_id": i, "vaccine_id": 7,
                          "applied_date": D(2024, 1, 1), "clinic_location": zone})
    r = _dose_registry(spark, doses)
    tiers = {x.name: x.risk for x in reports.zone_risk_map(r).collect()}
    assert tiers == {"z3": "low", "z4": "medium", "z9": "medium", "z10": "high", "z19": "high", "z20": "high",
                     "z39": "high", "z40": "high", "": "medium"}
    rep = {x.zone_name: x.risk_level for x in reports.report_zone_risk(r, D(2024, 1, 1), D(2024, 1, 1), 1).collect()}
    assert rep == {"z3": "low", "z4": "low", "z9": "low", "z10": "low", "z19": "low", "z20": "medium",
                   "z39": "medium", "z40": "high"}
    assert set(x.zone_name for x in reports.report_zone_risk(r, D(2024, 1, 1), D(2024, 1, 1), 10).collect()) == {
        "z10", "z19", "z20", "z39", "z40"}


def test_report_rounding_and_empty_inputs(spark):
    doses = [{"record_id": i, "patient_id": i, "vaccine_id": 7 if i <= 23 else 8, "applied_date": D(2024, 1, 1)}
             for i in range(1, 161)]
    r = registry(spark, doses=doses, vaccines=[{"id_vaccine": 7, "name": "Same"}, {"id_vaccine": 8, "name": "Same"}])
    share = reports.report_vaccine_share(r, D(2024, 1, 1), D(2024, 1, 1), 8).collect()
    assert len(share) == 1 and share[0].doses_applied == 160 and share[0].share_percent == Decimal("100.00")
    r2 = registry(spark, doses=doses, vaccines=[{"id_vaccine": 7, "name": "A"}, {"id_vaccine": 8, "name": "B"}])
    got = {x.vaccine_name: x.share_percent for x in reports.report_vaccine_share(r2, D(2024, 1, 1), D(2024, 1, 1)).collect()}
    assert got["A"] == Decimal("14.38")
    kpi = reports.report_kpis(r2, D(2023, 1, 1), D(2023, 12, 31)).first()
    assert (kpi.total_doses_applied, kpi.target_population, kpi.coverage_percent, kpi.avg_delay_days) == (
        0, 0, Decimal("0.00"), Decimal("0.00"))
    assert reports.report_monthly(r2, D(2023, 1, 1), D(2023, 12, 31)).count() == 0


def test_directory_fallbacks(spark):
    r = registry(
        spark,
        patients=[{"patient_id": 1, "first_name": "A", "last_name": "B", "birth_date": D(2020, 1, 1), "allergies": ""},
                  {"patient_id": 2, "first_name": "C", "last_name": "D", "birth_date": D(2020, 1, 1)}],
        guardianships=[{"relation_id": 1, "patient_id": 1, "guardian_id": 10},
                       {"relation_id": 2, "patient_id": 1, "guardian_id": 11},
                       {"relation_id": 3, "patient_id": 1, "guardian_id": 99}],
        guardians=[{"guardian_id": 10, "name": "G", "lastname": None, "number": 0},
                   {"guardian_id": 11, "name": "H", "lastname": "I", "number": 5551234}],
    )
    rows = {(x.patient_id, x.relation_id): (x.guardian, x.contact, x.allergies)
            for x in directory.patient_directory(r).collect()}
    assert rows == {(1, 1): ("G", "Sin teléfono", "Ninguna"), (1, 2): ("H I", "5551234", "Ninguna"),
                    (1, 3): ("Sin tutor", "Sin teléfono", "Ninguna"), (2, None): ("Sin tutor", "Sin teléfono", "Ninguna")}
    prof = {x.patient_id: x.guardian for x in directory.patient_profile(r, D(2024, 1, 1)).collect()}
    assert prof == {1: "G", 2: "Sin tutor"}


def test_search_wildcards_and_limits(spark):
    r = registry(
        spark,
        patients=[{"patient_id": i, "first_name": f"Ana{i:02d}", "last_name": "López", "birth_date": D(2020, 1, 1)}
                  for i in range(1, 8)] + [
            {"patient_id": 50, "first_name": "x%y", "last_name": "q_z\\w", "birth_date": D(2020, 1, 1)}],
        staff=[{"worker_id": 3, "name": "José", "lastname": None, "mail": "jose@clinic.example"}],
        vaccines=[{"id_vaccine": 9, "name": "Hepatitis"}],
    )
    assert directory.global_search(r, "   ").count() == 0
    ana = directory.global_search(r, "ANA").collect()
    assert [x.rank for x in ana] == [1, 2, 3, 4, 5] and ana[0].title == "Ana01 López"
    assert [x.id for x in directory.global_search(r, "x\\%y").collect()] == [50]
    assert [x.id for x in directory.global_search(r, "q\\_z").collect()] == [50]
    assert {x.id for x in directory.global_search(r, "n_0").collect()} == {1, 2, 3, 4, 5}
    assert [x.type for x in directory.global_search(r, "jos").collect()] == ["personal"]
    assert directory.global_search(r, "jose").filter("type = 'personal' AND subtitle = 'Sin rol - jose@clinic.example'").count() == 1
    assert directory.name_or_id_filter(r, "jose").count() == 0
    assert [x.patient_id for x in directory.name_or_id_filter(r, " 50 ").collect()] == [50]
    assert [x.patient_id for x in directory.name_or_id_filter(r, "x%").collect()] == [50]


def test_staff_directory_codes(spark):
    r = registry(spark, staff=[
        {"worker_id": 1234, "name": "ana", "lastname": "", "role": None},
        {"worker_id": 7, "name": "Beto", "lastname": "cruz", "role": "Almacen"},
    ])
    got = {x.worker_id: (x.code, x.initials, x.role, x.seq) for x in directory.staff_directory(r).collect()}
    assert got == {1234: ("EMP1234", "A", "Sin rol", 2), 7: ("EMP007", "BC", "Almacen", 1)}


def test_progress_truncates(spark):
    r = _dose_registry(spark, [
        {"record_id": i, "patient_id": 1, "vaccine_id": 7, "applied_date": D(2024, 1, 1),
         "dose_applied": "D2" if i <= 21 else "D1"} for i in range(1, 30)
    ] + [{"record_id": 100, "patient_id": 1, "vaccine_id": 7, "applied_date": D(2024, 1, 1), "dose_applied": "D2"}])
    got = {x.patient_id: (x.applied, x.pending, x.pct) for x in schedule.schedule_progress(r, D(2023, 1, 1)).collect()}
    assert got[1] == (30, 22, 57) and got[2] == (0, 0, 0)
