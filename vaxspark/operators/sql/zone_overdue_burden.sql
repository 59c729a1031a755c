-- Overdue pairs on 2025-07-01 per clinic of each pair's latest dose.
WITH seq AS (
  SELECT vaccine_id, min_interval_days,
         row_number() OVER (PARTITION BY vaccine_id ORDER BY ideal_age_months, id_scheme) AS pos
  FROM schedule_steps
), p AS (
  SELECT patient_id, vaccine_id, count(*) AS n, max(applied_date) AS last_date
  FROM doses
  WHERE patient_id IN (SELECT patient_id FROM patients) AND vaccine_id IN (SELECT id_vaccine FROM vaccines)
  GROUP BY patient_id, vaccine_id
), z AS (
  SELECT patient_id, vaccine_id, clinic_location FROM (
    SELECT patient_id, vaccine_id, clinic_location,
           row_number() OVER (PARTITION BY patient_id, vaccine_id ORDER BY applied_date DESC, record_id DESC) AS k
    FROM doses WHERE patient_id IS NOT NULL AND vaccine_id IS NOT NULL) WHERE k = 1
), late AS (
  SELECT p.patient_id, p.vaccine_id,
         date_diff('day', CAST(p.last_date + coalesce(seq.min_interval_days, 0) AS DATE), DATE '2025-07-01') AS days
  FROM p JOIN seq ON seq.vaccine_id = p.vaccine_id AND seq.pos = p.n + 1
  WHERE CAST(p.last_date + coalesce(seq.min_interval_days, 0) AS DATE) < DATE '2025-07-01'
)
SELECT z.clinic_location AS zone_name, count(*) AS overdue_pairs, count(DISTINCT late.patient_id) AS overdue_children,
       CAST(max(days) AS INTEGER) AS max_days_overdue
FROM late JOIN z ON z.patient_id = late.patient_id AND z.vaccine_id = late.vaccine_id
WHERE z.clinic_location IS NOT NULL AND z.clinic_location <> ''
GROUP BY z.clinic_location
