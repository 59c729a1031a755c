"""Memory of single tasks: rows are dealt over parts that follow their number."""

import datetime as dt

import pytest

from tests.builders import registry
from vaxspark.functions import plan
from vaxspark.operators import planning, protection, quality, schedule

OPERATORS = [
    planning.missed_vaccination_visits,
    protection.dose_validity_audit,
    quality.lot_usage_summary,
    schedule.coverage_by_birth_cohort,
    schedule.vaccine_completion_rates,
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_doses_are_grouped_in_bounded_parts(spark, monkeypatch, operator):
    monkeypatch.setattr(plan, "PART_ROWS", 1)
    r = registry(
        spark, doses=[{"record_id": k, "patient_id": k, "vaccine_id": 1, "lot_number": "x", "applied_date": dt.date(2024, 1, 1)} for k in range(37)],
        vaccines=[{"id_vaccine": 1, "name": "v"}], schedule_steps=[{"id_scheme": 1, "vaccine_id": 1, "dose_number": "1", "ideal_age_months": 0}],
    )
    assert "37), REPARTITION_BY_NUM" in operator(r)._jdf.queryExecution().executedPlan().toString()
