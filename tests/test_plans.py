import datetime as dt
import json

from tests.compare import rows_of
from vaxspark import jobs
from vaxspark.operators import reports, schedule
from vaxspark.plans import public_report as plan
from vaxspark.plans import sql_functions
from vaxspark.sources.registry import load

D = dt.date


def test_sql_functions_equal_operators(spark, sf001):
    r = load(spark, sf001)
    sql_functions.register(spark, r)
    lo, hi = jobs.REPORT_FROM, jobs.REPORT_TO
    call = f"(DATE '{lo}', DATE '{hi}', 10)"
    assert rows_of(spark.sql(f"SELECT * FROM report_kpis{call}")) == rows_of(reports.report_kpis(r, lo, hi, 10))
    assert rows_of(spark.sql(f"SELECT * FROM report_monthly{call}")) == rows_of(reports.report_monthly(r, lo, hi))
    assert rows_of(spark.sql(f"SELECT * FROM report_vaccine_share{call}")) == rows_of(
        reports.report_vaccine_share(r, lo, hi, 8))
    assert rows_of(spark.sql(f"SELECT * FROM report_zone_risk{call}")) == rows_of(
        reports.report_zone_risk(r, lo, hi, 10))
    # the default min_group is 10
    assert rows_of(spark.sql(f"SELECT * FROM report_zone_risk(DATE '{lo}', DATE '{hi}')")) == rows_of(
        reports.report_zone_risk(r, lo, hi, 10))
    child = 12
    assert rows_of(spark.sql(f"SELECT * FROM vaccine_status({child})")) == rows_of(
        schedule.vaccine_status(r).filter(f"patient_id = {child}"))
    assert rows_of(spark.sql(f"SELECT * FROM patient_vaccine_summary({child})")) == rows_of(
        schedule.patient_vaccine_summary(r).filter(f"patient_id = {child}"))
    got = rows_of(spark.sql(f"SELECT * FROM next_appointments({child}, DATE '{jobs.AS_OF}')"))
    assert got == rows_of(schedule.next_appointments(r, jobs.AS_OF).filter(f"patient_id = {child}"))


def test_report_filters_defaults_and_errors():
    as_of = D(2025, 7, 1)
    assert plan.report_filters(as_of, None, "junk", 0) == (as_of - dt.timedelta(days=3650), as_of, 1)
    assert plan.report_filters(as_of, "2024-2-30", "2024-3-5", 5) == (as_of - dt.timedelta(days=3650), D(2024, 3, 5), 5)
    assert plan.parse_day("2024") is None and plan.parse_day("01/02/2024") is None


def test_public_report_document(spark, sf001):
    r = load(spark, sf001)
    lo, hi = jobs.REPORT_FROM, jobs.REPORT_TO
    doc = plan.public_report(r, jobs.AS_OF, lo.isoformat(), hi.isoformat(), -3).first()
    assert (doc.date_from, doc.date_to, doc.min_group) == (lo, hi, 1)
    assert rows_of(spark.createDataFrame([doc.kpis])) == rows_of(reports.report_kpis(r, lo, hi, 1))
    months = [m.period_start for m in doc.monthly]
    assert months == sorted(months)
    assert len(doc.monthly) == reports.report_monthly(r, lo, hi).count()
    shares = [(-v.doses_applied, v.vaccine_name) for v in doc.vaccines]
    assert shares == sorted(shares) and len(shares) <= 8
    zones = [(-z.doses_applied, z.zone_name) for z in doc.zones]
    assert zones == sorted(zones)
    assert len(doc.zones) == reports.report_zone_risk(r, lo, hi, 1).count()
    line = plan.report_json(plan.public_report(r, jobs.AS_OF, lo.isoformat(), hi.isoformat(), 1)).first().line
    parsed = json.loads(line)
    assert parsed["date_from"] == lo.isoformat()
    assert isinstance(parsed["kpis"]["coverage_percent"], (int, float))


def test_public_report_equals_the_single_reports(spark, sf001):
    r = load(spark, sf001)
    for lo, hi, group in ((jobs.REPORT_FROM, jobs.REPORT_TO, 10), (D(2016, 1, 1), D(2026, 12, 31), 25), (D(1990, 1, 1), D(1990, 1, 2), 1)):
        doc = plan.public_report(r, jobs.AS_OF, lo.isoformat(), hi.isoformat(), group)
        assert rows_of(doc.select("kpis.*")) == rows_of(reports.report_kpis(r, lo, hi, group))
        assert rows_of(doc.selectExpr("inline(monthly)")) == rows_of(reports.report_monthly(r, lo, hi))
        assert rows_of(doc.selectExpr("inline(vaccines)")) == rows_of(reports.report_vaccine_share(r, lo, hi, 8))
        assert rows_of(doc.selectExpr("inline(zones)")) == rows_of(reports.report_zone_risk(r, lo, hi, group))


def test_public_report_reads_the_doses_once(spark, sf0001):
    doc = plan.public_report(load(spark, sf0001), jobs.AS_OF)
    scans = [x for x in doc._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in x and "doses.parquet" in x]
    assert len(scans) == 1


def test_reversed_range_gives_no_row(spark, sf0001):
    r = load(spark, sf0001)
    assert plan.public_report(r, jobs.AS_OF, "2025-01-01", "2024-01-01").count() == 0
