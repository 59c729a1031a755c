"""The registry's table functions, callable from SQL.

``register(spark, r)`` exposes the registry tables as temporary views and
defines SQL table functions over them:

* ``patient_vaccine_summary(patient_id)``, ``vaccine_status(patient_id)`` and
  ``next_appointments(patient_id, as_of)``: per-child views of the
  population-wide results; the child filter is pushed through the plan.
* ``report_kpis``, ``report_monthly``, ``report_vaccine_share`` and
  ``report_zone_risk`` ``(date_from, date_to, min_group DEFAULT 10)``: the
  public report parts, written in SQL over the dose facts.

Example::

    SELECT * FROM report_kpis(DATE '2024-01-01', DATE '2024-12-31')
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from vaxspark.operators import schedule
from vaxspark.sources import schemas
from vaxspark.sources.registry import Registry

REPORT_KPIS = """
CREATE OR REPLACE TEMPORARY FUNCTION report_kpis(date_from DATE, date_to DATE, min_group INT DEFAULT 10)
RETURNS TABLE (total_doses_applied BIGINT, target_population BIGINT, reached_population BIGINT,
               coverage_percent DECIMAL(8,2), avg_delay_days DECIMAL(8,2), active_zones BIGINT)
RETURN
WITH d AS (
  SELECT * FROM doses WHERE applied_date BETWEEN date_from AND date_to
), s AS (
  SELECT vaccine_id, dose_number, min_by(ideal_age_months, id_scheme) AS ideal
  FROM schedule_steps GROUP BY vaccine_id, dose_number
), dl AS (
  SELECT CASE WHEN s.vaccine_id IS NULL THEN NULL
              ELSE greatest(datediff(d.applied_date, add_months(p.birth_date, s.ideal)), 0) END AS delay
  FROM d JOIN patients p ON p.patient_id = d.patient_id
  LEFT JOIN s ON s.vaccine_id = d.vaccine_id AND s.dose_number = coalesce(d.dose_applied, '')
), z AS (
  SELECT clinic_location FROM d WHERE clinic_location <> ''
  GROUP BY clinic_location HAVING count(DISTINCT patient_id) >= min_group
), f AS (
  SELECT (SELECT count(*) FROM d) AS total,
         (SELECT count(*) FROM patients) AS target,
         (SELECT count(DISTINCT patient_id) FROM d) AS reached,
         (SELECT coalesce(sum(delay), 0) FROM dl) AS dsum,
         (SELECT count(delay) FROM dl) AS dn,
         (SELECT count(*) FROM z) AS zones
)
SELECT total, target, reached,
       CAST(CASE WHEN target = 0 THEN 0
            ELSE CAST((reached * 20000 + target) div (2 * target) AS DECIMAL(20,0)) / 100 END AS DECIMAL(8,2)),
       CAST(CASE WHEN dn = 0 THEN 0
            ELSE CAST((dsum * 200 + dn) div (2 * dn) AS DECIMAL(20,0)) / 100 END AS DECIMAL(8,2)),
       zones
FROM f
"""

REPORT_MONTHLY = """
CREATE OR REPLACE TEMPORARY FUNCTION report_monthly(date_from DATE, date_to DATE, min_group INT DEFAULT 10)
RETURNS TABLE (period_start DATE, period_label STRING, doses_applied BIGINT, unique_patients BIGINT)
RETURN
SELECT trunc(applied_date, 'MM'), date_format(trunc(applied_date, 'MM'), 'yyyy-MM'),
       count(*), count(DISTINCT patient_id)
FROM doses WHERE applied_date BETWEEN date_from AND date_to
GROUP BY trunc(applied_date, 'MM')
"""

REPORT_VACCINE_SHARE = """
CREATE OR REPLACE TEMPORARY FUNCTION report_vaccine_share(date_from DATE, date_to DATE, min_group INT DEFAULT 10)
RETURNS TABLE (vaccine_name STRING, doses_applied BIGINT, unique_patients BIGINT, share_percent DECIMAL(8,2))
RETURN
WITH d AS (SELECT * FROM doses WHERE applied_date BETWEEN date_from AND date_to),
t AS (SELECT count(*) AS n FROM d),
g AS (
  SELECT v.name AS vaccine_name, count(*) AS doses_applied, count(DISTINCT d.patient_id) AS unique_patients
  FROM d JOIN vaccines v ON v.id_vaccine = d.vaccine_id GROUP BY v.name
  ORDER BY doses_applied DESC, vaccine_name ASC LIMIT 8
)
SELECT vaccine_name, doses_applied, unique_patients,
       CAST(CASE WHEN t.n = 0 THEN 0
            ELSE CAST((doses_applied * 20000 + t.n) div (2 * t.n) AS DECIMAL(20,0)) / 100 END AS DECIMAL(8,2))
FROM g CROSS JOIN t
"""

REPORT_ZONE_RISK = """
CREATE OR REPLACE TEMPORARY FUNCTION report_zone_risk(date_from DATE, date_to DATE, min_group INT DEFAULT 10)
RETURNS TABLE (zone_name STRING, doses_applied BIGINT, unique_patients BIGINT, risk_level STRING, risk_label STRING)
RETURN
SELECT clinic_location, count(*), count(DISTINCT patient_id),
       CASE WHEN count(*) >= 40 THEN 'high' WHEN count(*) >= 20 THEN 'medium' ELSE 'low' END,
       CASE WHEN count(*) >= 40 THEN 'Alto' WHEN count(*) >= 20 THEN 'Medio' ELSE 'Bajo' END
FROM doses
WHERE applied_date BETWEEN date_from AND date_to AND clinic_location IS NOT NULL AND clinic_location <> ''
GROUP BY clinic_location
HAVING count(DISTINCT patient_id) >= min_group
"""

PATIENT_VACCINE_SUMMARY = """
CREATE OR REPLACE TEMPORARY FUNCTION patient_vaccine_summary(child BIGINT)
RETURNS TABLE (patient_id BIGINT, patient_name STRING, birth_date DATE, vaccines_applied STRING,
               blood_type STRING, allergies STRING)
RETURN SELECT * FROM registry_patient_vaccine_summary WHERE patient_id = child
"""

VACCINE_STATUS = """
CREATE OR REPLACE TEMPORARY FUNCTION vaccine_status(child BIGINT)
RETURNS TABLE (patient_id BIGINT, vaccine_id BIGINT, vaccine_name STRING, doses_applied BIGINT,
               last_date DATE, last_worker STRING, next_date DATE, lot_notes STRING)
RETURN SELECT * FROM registry_vaccine_status WHERE patient_id = child
"""

NEXT_APPOINTMENTS = """
CREATE OR REPLACE TEMPORARY FUNCTION next_appointments(child BIGINT, as_of DATE DEFAULT current_date())
RETURNS TABLE (patient_id BIGINT, patient_name STRING, vaccine_id BIGINT, vaccine_name STRING,
               next_dose STRING, appointment_date DATE, status STRING)
RETURN
SELECT patient_id, patient_name, vaccine_id, vaccine_name, next_dose, due_date, 'Cita programable/existente'
FROM registry_open_pairs WHERE patient_id = child AND due_date >= as_of
"""

FUNCTIONS = [
    REPORT_KPIS, REPORT_MONTHLY, REPORT_VACCINE_SHARE, REPORT_ZONE_RISK,
    PATIENT_VACCINE_SUMMARY, VACCINE_STATUS, NEXT_APPOINTMENTS,
]


def register(spark: SparkSession, r: Registry) -> list[str]:
    """Register the registry views and table functions; returns the
    function names."""
    for name in schemas.REGISTRY:
        getattr(r, name).createOrReplaceTempView(name)
    schedule.patient_vaccine_summary(r).createOrReplaceTempView("registry_patient_vaccine_summary")
    schedule.vaccine_status(r).createOrReplaceTempView("registry_vaccine_status")
    names = r.patients.select("patient_id", "first_name", "last_name")
    open_pairs = schedule.open_pairs(r).join(names, "patient_id").selectExpr(
        "patient_id", "concat_ws(' ', first_name, last_name) AS patient_name", "vaccine_id", "vaccine_name",
        "next_label AS next_dose", "due_date",
    )
    open_pairs.createOrReplaceTempView("registry_open_pairs")
    for ddl in FUNCTIONS:
        spark.sql(ddl)
    return [
        "report_kpis", "report_monthly", "report_vaccine_share", "report_zone_risk",
        "patient_vaccine_summary", "vaccine_status", "next_appointments",
    ]
