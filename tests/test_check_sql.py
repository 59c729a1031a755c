import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from vaxspark import jobs
from vaxspark.operators import reports as reports_mod
from vaxspark.operators import reports
from vaxspark.sources.registry import load

SQL_JOBS = [
    "dose_delays", "report_kpis", "report_monthly", "report_vaccine_share", "report_zone_risk",
    "zone_risk_map", "zone_risk_summary", "dashboard_counts", "application_stats",
    "zone_monthly_activity", "worker_monthly_activity",
    "dose_sequence", "vaccine_status", "next_appointments", "overdue_doses", "dose_history",
    "upcoming_doses", "application_log", "patient_history", "missing_doses", "schedule_progress",
    "patient_vaccine_summary", "schedule_listing", "vaccine_completion_rates", "coverage_by_birth_cohort",
    "patient_ages", "vaccine_catalog", "staff_directory", "name_or_id_filter", "text_filter",
    "patient_directory", "patient_profile", "recent_patients", "low_stock", "entity_index",
    "staff_by_role", "guardian_children", "duplicate_dose_entries", "dose_date_anomalies", "lot_trace",
    "lot_usage_summary", "beacon_triple_conflicts", "dose_eligibility_check", "eligibility_reason_summary",
    "registry_ingest", "live_zone_risk_stream", "scan_resolution_stream", "scan_daily_by_place",
    "form_intake_stream", "appointment_reminders", "scan_presence_daily",
    "zone_overdue_burden", "guardian_contact_quality", "cohort_timeliness",
    "duplicate_patient_candidates", "registry_sql_functions", "patient_deletion", "vaccine_deletion",
    "registry_bulk_load", "vaccine_registration", "beacon_registration",
    "staff_registration", "dose_back_entry", "patient_registration",
    "result_json_export",
    "vaccination_cards", "vaccine_demand_plan", "missed_vaccination_visits", "patient_merge",
    "dose_validity_audit", "coverage_trend", "exposure_contacts",
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_monthly_sums_to_kpi_total(spark, sf001):
    r = load(spark, sf001)
    kpi = reports.report_kpis(r, jobs.REPORT_FROM, jobs.REPORT_TO).first()
    monthly = reports.report_monthly(r, jobs.REPORT_FROM, jobs.REPORT_TO).agg(F.sum("doses_applied")).first()[0]
    assert monthly == kpi.total_doses_applied


def test_approx_reach_within_tolerance(spark, sf001):
    r = load(spark, sf001)
    approx = {row.zone_name: row.approx_patients for row in reports.approx_zone_reach(r).collect()}
    exact = (
        r.doses.filter(F.col("clinic_location").isNotNull())
        .groupBy("clinic_location").agg(F.count_distinct("patient_id").alias("n")).collect()
    )
    for row in exact:
        assert abs(approx[row.clinic_location] - row.n) <= 0.05 * row.n
    months = {row.period_start: row.approx_patients for row in reports.approx_monthly_reach(r).collect()}
    exact_m = r.doses.groupBy(F.trunc("applied_date", "month").alias("m")).agg(
        F.count_distinct("patient_id").alias("n")).collect()
    for row in exact_m:
        assert abs(months[row.m] - row.n) <= 0.05 * row.n


def test_delay_quantiles_rank_error(spark, sf001):
    r = load(spark, sf001)
    q = {row.vaccine_id: row for row in reports.dose_delay_quantiles(r, jobs.REPORT_FROM, jobs.REPORT_TO).collect()}
    values = {}
    for row in reports.dose_delay_rows(r, jobs.REPORT_FROM, jobs.REPORT_TO).collect():
        if row.delay_days is not None:
            values.setdefault(row.vaccine_id, []).append(row.delay_days)
    assert set(q) == set(values)
    for vid, vals in values.items():
        vals.sort()
        n = len(vals)
        assert q[vid].delays == n
        for frac, got in ((0.5, q[vid].p50_delay), (0.9, q[vid].p90_delay)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (vid, got)
            assert min(abs(rk - frac * n) for rk in ranks) <= 0.01 * n + 1


def test_stored_sketches_merge_to_direct_reach(spark, sf001):
    from vaxspark.sources.registry import load

    r = load(spark, sf001)
    sketches = reports_mod.reach_sketches(r)
    merged = {x.zone_name: (x.doses_applied, x.approx_patients)
              for x in reports_mod.merged_reach(sketches.filter("zone_name IS NOT NULL"), "zone_name").collect()}
    direct = {x.zone_name: (x.doses_applied, x.approx_patients) for x in reports_mod.approx_zone_reach(r).collect()}
    assert merged == direct
