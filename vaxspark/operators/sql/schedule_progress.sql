-- Per child: doses given, doses pending after 2025-07-01 by their labelled steps, truncated share.
WITH lab AS (
  SELECT vaccine_id, dose_number, arg_min_null(min_interval_days, id_scheme) AS iv
  FROM schedule_steps GROUP BY vaccine_id, dose_number
), h AS (
  SELECT d.patient_id,
         CASE WHEN lab.iv IS NOT NULL AND lab.iv <> 0 THEN CAST(d.applied_date + lab.iv AS DATE) END AS next_date
  FROM doses d LEFT JOIN lab ON lab.vaccine_id = d.vaccine_id AND lab.dose_number = d.dose_applied
), c AS (
  SELECT patient_id, count(*) AS applied, count(*) FILTER (WHERE next_date > DATE '2025-07-01') AS pending
  FROM h GROUP BY patient_id
)
SELECT p.patient_id, coalesce(c.applied, 0) AS applied, coalesce(c.pending, 0) AS pending,
       coalesce(c.applied, 0) + coalesce(c.pending, 0) AS total,
       CASE WHEN coalesce(c.applied, 0) + coalesce(c.pending, 0) = 0 THEN 0
            ELSE CAST(trunc(c.applied::DOUBLE / (c.applied + c.pending) * 100) AS INTEGER) END AS pct
FROM patients p LEFT JOIN c ON c.patient_id = p.patient_id
