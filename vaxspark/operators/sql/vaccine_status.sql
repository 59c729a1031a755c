-- Status of every started pair of a catalogued vaccine.
WITH seq AS (
  SELECT vaccine_id, dose_number, min_interval_days,
         row_number() OVER (PARTITION BY vaccine_id ORDER BY ideal_age_months, id_scheme) AS pos
  FROM schedule_steps
), d AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id, vaccine_id ORDER BY applied_date DESC, record_id DESC) AS rk
  FROM doses WHERE patient_id IS NOT NULL AND vaccine_id IS NOT NULL
), p AS (
  SELECT patient_id, vaccine_id, count(*) AS n, max(applied_date) AS last_date,
         max(CASE WHEN rk = 1 THEN worker_id END) AS last_worker_id,
         array_to_string(list_sort(list(DISTINCT CASE WHEN lot_number IS NULL THEN 'N/A' ELSE 'Lote: ' || lot_number END)), '; ') AS lot_notes
  FROM d GROUP BY patient_id, vaccine_id
)
SELECT p.patient_id, p.vaccine_id, v.name AS vaccine_name, p.n AS doses_applied, p.last_date,
       coalesce(CASE WHEN s.worker_id IS NOT NULL THEN concat_ws(' ', s.name, s.lastname) END, '') AS last_worker,
       CASE WHEN seq.pos IS NOT NULL THEN CAST(p.last_date + coalesce(seq.min_interval_days, 0) AS DATE) END AS next_date,
       p.lot_notes
FROM p JOIN vaccines v ON v.id_vaccine = p.vaccine_id
LEFT JOIN seq ON seq.vaccine_id = p.vaccine_id AND seq.pos = p.n + 1
LEFT JOIN staff s ON s.worker_id = p.last_worker_id
