-- Children registered, started and complete per birth year and scheduled vaccine.
WITH st AS (
  SELECT s.vaccine_id, count(*) AS steps FROM schedule_steps s
  WHERE s.vaccine_id IN (SELECT id_vaccine FROM vaccines) GROUP BY s.vaccine_id
), c AS (SELECT year(birth_date) AS birth_year, count(*) AS children FROM patients GROUP BY 1),
p AS (
  SELECT year(pt.birth_date) AS birth_year, d.vaccine_id, d.patient_id, count(*) AS n
  FROM doses d JOIN patients pt ON pt.patient_id = d.patient_id
  GROUP BY 1, 2, 3
), a AS (
  SELECT p.birth_year, p.vaccine_id, count(*) AS started, count(*) FILTER (WHERE p.n >= st.steps) AS completed
  FROM p JOIN st ON st.vaccine_id = p.vaccine_id GROUP BY 1, 2
)
SELECT CAST(c.birth_year AS INTEGER) AS birth_year, st.vaccine_id, c.children,
       coalesce(a.started, 0) AS started, coalesce(a.completed, 0) AS completed,
       CAST(CAST((coalesce(a.started, 0) * 20000 + c.children) // (2 * c.children) AS DECIMAL(18,0)) / 100 AS DECIMAL(8,2)) AS started_percent,
       CAST(CAST((coalesce(a.completed, 0) * 20000 + c.children) // (2 * c.children) AS DECIMAL(18,0)) / 100 AS DECIMAL(8,2)) AS completed_percent
FROM c CROSS JOIN st
LEFT JOIN a ON a.birth_year = c.birth_year AND a.vaccine_id = st.vaccine_id
