-- Per birth year and step due by 2025-07-01: children due and dosed within 30 days of the ideal age.
WITH s AS (
  SELECT vaccine_id, dose_number, arg_min_null(ideal_age_months, id_scheme) AS ideal
  FROM schedule_steps WHERE vaccine_id IN (SELECT id_vaccine FROM vaccines)
  GROUP BY vaccine_id, dose_number
), due AS (
  SELECT year(p.birth_date) AS birth_year, s.vaccine_id, s.dose_number, count(*) AS due_children
  FROM patients p CROSS JOIN s
  WHERE CAST(p.birth_date + to_months(s.ideal) AS DATE) <= DATE '2025-07-01'
  GROUP BY 1, 2, 3
), timely AS (
  SELECT year(p.birth_date) AS birth_year, s.vaccine_id, s.dose_number, count(DISTINCT p.patient_id) AS timely_children
  FROM doses d JOIN patients p ON p.patient_id = d.patient_id
  JOIN s ON s.vaccine_id = d.vaccine_id AND s.dose_number = d.dose_applied
  WHERE d.applied_date <= DATE '2025-07-01'
    AND CAST(p.birth_date + to_months(s.ideal) AS DATE) <= DATE '2025-07-01'
    AND date_diff('day', CAST(p.birth_date + to_months(s.ideal) AS DATE), d.applied_date) <= 30
  GROUP BY 1, 2, 3
)
SELECT CAST(due.birth_year AS INTEGER) AS birth_year, due.vaccine_id, due.dose_number, due.due_children,
       coalesce(t.timely_children, 0) AS timely_children,
       CAST(CAST((coalesce(t.timely_children, 0) * 20000 + due.due_children) // (2 * due.due_children) AS DECIMAL(18,0)) / 100 AS DECIMAL(8,2)) AS timely_percent
FROM due LEFT JOIN timely t ON t.birth_year = due.birth_year AND t.vaccine_id = due.vaccine_id AND t.dose_number = due.dose_number
