"""Plan checks: no Python evaluation anywhere, filters reach the scan."""

import pytest

from vaxspark import jobs

READ_ONLY_JOBS = [
    "report_kpis", "dose_delays", "report_monthly", "report_vaccine_share", "report_zone_risk",
    "zone_risk_map", "zone_risk_summary", "dashboard_counts", "application_stats", "zone_monthly_activity",
    "worker_monthly_activity", "approx_zone_reach", "approx_monthly_reach", "dose_delay_quantiles",
    "vaccine_status", "next_appointments", "overdue_doses", "dose_history", "upcoming_doses",
    "application_log", "missing_doses", "schedule_progress", "patient_vaccine_summary",
    "vaccine_completion_rates", "coverage_by_birth_cohort", "patient_ages", "name_or_id_filter",
    "text_filter", "patient_directory", "patient_profile", "recent_patients", "low_stock", "global_search",
    "staff_by_role", "guardian_children", "duplicate_dose_entries", "duplicate_patient_candidates",
    "dose_date_anomalies", "lot_trace", "lot_usage_summary", "beacon_triple_conflicts",
    "dose_eligibility_check", "eligibility_reason_summary", "scan_daily_by_place", "appointment_reminders",
    "scan_presence_daily", "zone_overdue_burden", "guardian_contact_quality",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, (name, marker)


def test_range_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(jobs.report_monthly(spark, sf0001))
    assert "PushedFilters: [IsNotNull(applied_date), GreaterThanOrEqual(applied_date,2024-01-01)" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.zone_risk_map(spark, sf0001))
    assert "ReadSchema: struct<clinic_location:string>" in plan
