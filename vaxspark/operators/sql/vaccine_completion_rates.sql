-- Children started and completed per vaccine by dose count.
WITH st AS (SELECT vaccine_id, count(*) AS steps FROM schedule_steps GROUP BY vaccine_id),
p AS (
  SELECT patient_id, vaccine_id, count(*) AS n FROM doses
  WHERE patient_id IN (SELECT patient_id FROM patients) AND vaccine_id IN (SELECT id_vaccine FROM vaccines)
  GROUP BY patient_id, vaccine_id
), a AS (
  SELECT p.vaccine_id, v.name AS vaccine_name, CAST(st.steps AS INTEGER) AS steps,
         count(*) AS started, count(*) FILTER (WHERE p.n >= st.steps) AS completed
  FROM p JOIN st ON st.vaccine_id = p.vaccine_id JOIN vaccines v ON v.id_vaccine = p.vaccine_id
  GROUP BY 1, 2, 3
)
SELECT *, CAST(CAST((completed * 20000 + started) // (2 * started) AS DECIMAL(18,0)) / 100 AS DECIMAL(8,2)) AS completion_percent
FROM a
