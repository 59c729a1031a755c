-- Doses falling due per scheduled vaccine in the 12 months from 2025-07, and the stock left after them.
WITH step AS (
  SELECT s.*, v.max_age_months, row_number() OVER (PARTITION BY s.vaccine_id ORDER BY s.ideal_age_months, s.id_scheme) AS k
  FROM schedule_steps s JOIN vaccines v ON v.id_vaccine = s.vaccine_id
), given AS (
  SELECT patient_id, vaccine_id, count(*) AS n FROM doses GROUP BY 1, 2
), due AS (
  SELECT s.vaccine_id, s.max_age_months, p.birth_date, greatest(CAST(p.birth_date + to_months(s.ideal_age_months) AS DATE), DATE '2025-07-01') AS day
  FROM patients p CROSS JOIN step s LEFT JOIN given g ON g.patient_id = p.patient_id AND g.vaccine_id = s.vaccine_id
  WHERE s.k > coalesce(g.n, 0)
), demand AS (
  SELECT vaccine_id, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n FROM due
  WHERE max_age_months IS NULL
     OR (year(day) - year(birth_date)) * 12 + month(day) - month(birth_date) - CASE WHEN day(day) < day(birth_date) THEN 1 ELSE 0 END <= max_age_months
  GROUP BY 1, 2
), calendar AS (
  SELECT v.id_vaccine AS vaccine_id, v.inventory, CAST(DATE '2025-07-01' + to_months(CAST(i AS INTEGER)) AS DATE) AS month
  FROM vaccines v CROSS JOIN range(12) t(i) WHERE v.id_vaccine IN (SELECT vaccine_id FROM schedule_steps)
)
SELECT c.vaccine_id, c.month, coalesce(d.n, 0) AS doses_due,
       CAST(c.inventory - sum(coalesce(d.n, 0)) OVER (PARTITION BY c.vaccine_id ORDER BY c.month) AS BIGINT) AS stock_left
FROM calendar c LEFT JOIN demand d ON d.vaccine_id = c.vaccine_id AND d.month = c.month
