-- Every dose request (one per request_id) judged alone against the registry.
WITH r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS k FROM dose_requests) WHERE k = 1
), seq AS (
  SELECT vaccine_id, dose_number, min_interval_days,
         row_number() OVER (PARTITION BY vaccine_id ORDER BY ideal_age_months, id_scheme) AS pos
  FROM schedule_steps
), st AS (SELECT vaccine_id, count(*) AS steps FROM schedule_steps GROUP BY vaccine_id),
h AS (
  SELECT patient_id, vaccine_id, count(*) AS cnt, max(applied_date) AS last_date
  FROM doses WHERE patient_id IS NOT NULL AND vaccine_id IS NOT NULL GROUP BY 1, 2
), j AS (
  SELECT r.request_id, r.patient_id, r.vaccine_id, r.worker_id, r.request_date,
         p.patient_id AS known_p, p.birth_date, v.id_vaccine AS known_v, v.inventory, v.min_age_months, v.max_age_months,
         coalesce(st.steps, 0) AS steps, coalesce(h.cnt, 0) AS cnt, h.last_date,
         seq.dose_number AS next_label, seq.min_interval_days AS next_interval,
         s.worker_id AS known_w,
         (year(r.request_date) - year(p.birth_date)) * 12 + (month(r.request_date) - month(p.birth_date))
           - CASE WHEN day(r.request_date) < day(p.birth_date) THEN 1 ELSE 0 END AS age
  FROM r
  LEFT JOIN patients p ON p.patient_id = r.patient_id
  LEFT JOIN vaccines v ON v.id_vaccine = r.vaccine_id
  LEFT JOIN st ON st.vaccine_id = r.vaccine_id
  LEFT JOIN h ON h.patient_id = r.patient_id AND h.vaccine_id = r.vaccine_id
  LEFT JOIN seq ON seq.vaccine_id = r.vaccine_id AND seq.pos = coalesce(h.cnt, 0) + 1
  LEFT JOIN staff s ON s.worker_id = r.worker_id
), z AS (
  SELECT request_id, next_label,
    CASE WHEN patient_id IS NULL OR patient_id = 0 OR vaccine_id IS NULL OR vaccine_id = 0 THEN 'missing_field'
         WHEN known_p IS NULL THEN 'unknown_patient'
         WHEN known_v IS NULL THEN 'unknown_vaccine'
         WHEN inventory IS NOT NULL AND inventory <= 0 THEN 'out_of_stock'
         WHEN cnt >= steps THEN 'schedule_complete'
         WHEN min_age_months IS NOT NULL AND age < min_age_months THEN 'too_young'
         WHEN max_age_months IS NOT NULL AND age > max_age_months THEN 'too_old'
         WHEN cnt > 0 AND next_interval IS NOT NULL AND next_interval <> 0
              AND date_diff('day', last_date, request_date) < next_interval THEN 'too_soon'
         WHEN worker_id IS NOT NULL AND known_w IS NULL THEN 'unknown_worker'
    END AS reason
  FROM j
)
SELECT request_id, reason IS NULL AS eligible, reason, CASE WHEN reason IS NULL THEN next_label END AS dose_number
FROM z
