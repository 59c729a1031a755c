-- Delay of each dose applied in 2024 after the ideal age of its labelled step.
WITH d AS (
  SELECT * FROM doses WHERE applied_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
), s AS (
  SELECT vaccine_id, dose_number, arg_min_null(ideal_age_months, id_scheme) AS ideal
  FROM schedule_steps GROUP BY vaccine_id, dose_number
)
SELECT d.record_id,
       CAST(CASE WHEN s.vaccine_id IS NULL THEN NULL
            ELSE greatest(date_diff('day', CAST(p.birth_date + to_months(s.ideal) AS DATE), d.applied_date), 0)
            END AS INTEGER) AS delay_days
FROM d JOIN patients p ON p.patient_id = d.patient_id
LEFT JOIN s ON s.vaccine_id = d.vaccine_id AND s.dose_number = coalesce(d.dose_applied, '')
