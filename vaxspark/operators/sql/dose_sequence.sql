-- Schedule steps numbered within their vaccine by ideal age, then id.
SELECT id_scheme, vaccine_id, dose_number, ideal_age_months, min_interval_days,
       CAST(row_number() OVER (PARTITION BY vaccine_id ORDER BY ideal_age_months, id_scheme) AS INTEGER) AS step_position
FROM schedule_steps
