-- Completed months and years of age of every child on 2025-07-01.
WITH m AS (
  SELECT patient_id,
         (year(DATE '2025-07-01') - year(birth_date)) * 12 + (month(DATE '2025-07-01') - month(birth_date))
         - CASE WHEN day(DATE '2025-07-01') < day(birth_date) THEN 1 ELSE 0 END AS months
  FROM patients
)
SELECT patient_id, CAST(greatest(months, 0) AS INTEGER) AS age_months,
       CAST(greatest(months, 0) // 12 AS INTEGER) AS age_years
FROM m
