-- Children old enough for each scheduled vaccine and those up to date, on each first of a month of 2024.
WITH month AS (
  SELECT CAST(DATE '2024-01-01' + to_months(CAST(i AS INTEGER)) AS DATE) AS month FROM range(12) t(i)
), due AS (
  SELECT m.month, p.patient_id, s.vaccine_id, count(*) AS steps
  FROM month m CROSS JOIN patients p CROSS JOIN schedule_steps s JOIN vaccines v ON v.id_vaccine = s.vaccine_id
  WHERE CAST(p.birth_date + to_months(s.ideal_age_months) AS DATE) < m.month
    AND (v.max_age_months IS NULL
      OR (year(m.month) - year(p.birth_date)) * 12 + month(m.month) - month(p.birth_date) - CASE WHEN day(p.birth_date) > 1 THEN 1 ELSE 0 END <= v.max_age_months)
  GROUP BY ALL
), given AS (
  SELECT m.month, d.patient_id, d.vaccine_id, count(*) AS doses FROM month m JOIN doses d ON d.applied_date < m.month GROUP BY ALL
), total AS (
  SELECT d.vaccine_id, d.month, count(*) AS children, count(*) FILTER (g.doses >= d.steps) AS up_to_date
  FROM due d LEFT JOIN given g ON g.month = d.month AND g.patient_id = d.patient_id AND g.vaccine_id = d.vaccine_id
  GROUP BY ALL
)
SELECT v.id_vaccine AS vaccine_id, m.month, coalesce(t.children, 0) AS children, coalesce(t.up_to_date, 0) AS up_to_date,
       CAST(CASE WHEN t.children IS NULL THEN 0 ELSE ((t.up_to_date * 20000 + t.children) // (2 * t.children)) / 100 END AS DECIMAL(8, 2)) AS percent
FROM vaccines v CROSS JOIN month m LEFT JOIN total t ON t.vaccine_id = v.id_vaccine AND t.month = m.month
WHERE v.id_vaccine IN (SELECT vaccine_id FROM schedule_steps)
