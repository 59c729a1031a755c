-- Each dose judged after the valid doses of its pair before it, one dose at a time.
WITH RECURSIVE step AS (
  SELECT *, row_number() OVER (PARTITION BY vaccine_id ORDER BY ideal_age_months, id_scheme) AS k FROM schedule_steps
), dose AS (
  SELECT d.record_id, d.patient_id, d.vaccine_id, d.applied_date, p.birth_date, v.min_age_months, v.max_age_months,
         CASE WHEN p.patient_id IS NULL THEN 'unknown_patient' WHEN v.id_vaccine IS NULL THEN 'unknown_vaccine'
              WHEN d.applied_date < p.birth_date THEN 'before_birth' END AS refused,
         (year(d.applied_date) - year(p.birth_date)) * 12 + month(d.applied_date) - month(p.birth_date)
           - CASE WHEN day(d.applied_date) < day(p.birth_date) THEN 1 ELSE 0 END AS age,
         row_number() OVER (PARTITION BY d.patient_id, d.vaccine_id ORDER BY d.applied_date, d.record_id) AS n
  FROM doses d LEFT JOIN patients p ON p.patient_id = d.patient_id LEFT JOIN vaccines v ON v.id_vaccine = d.vaccine_id
), judged AS (
  SELECT 0 AS n, patient_id, vaccine_id, 0 AS valid_doses, CAST(NULL AS DATE) AS latest, CAST(NULL AS BIGINT) AS record_id,
         CAST(NULL AS VARCHAR) AS reason, CAST(NULL AS VARCHAR) AS label
  FROM (SELECT DISTINCT patient_id, vaccine_id FROM dose)
  UNION ALL
  SELECT n, patient_id, vaccine_id, valid_doses + CASE WHEN reason IS NULL THEN 1 ELSE 0 END,
         CASE WHEN reason IS NULL THEN applied_date ELSE latest END, record_id, reason, CASE WHEN reason IS NULL THEN dose_number END
  FROM (
    SELECT d.n, d.patient_id, d.vaccine_id, j.valid_doses, j.latest, d.record_id, d.applied_date, s.dose_number,
           CASE WHEN d.refused IS NOT NULL THEN d.refused WHEN s.k IS NULL THEN 'schedule_complete'
                WHEN d.age < d.min_age_months THEN 'too_young' WHEN d.age > d.max_age_months THEN 'too_old'
                WHEN d.applied_date - j.latest < coalesce(s.min_interval_days, 0) THEN 'too_soon' END AS reason
    FROM judged j JOIN dose d ON d.n = j.n + 1 AND d.patient_id IS NOT DISTINCT FROM j.patient_id AND d.vaccine_id IS NOT DISTINCT FROM j.vaccine_id
    LEFT JOIN step s ON s.vaccine_id = d.vaccine_id AND s.k = j.valid_doses + 1
  )
)
SELECT record_id, reason IS NULL AS valid, reason, label AS dose_label FROM judged WHERE n > 0
