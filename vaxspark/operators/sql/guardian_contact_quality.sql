-- Guardians whose phone is missing, zero or not ten digits, with linked registered children.
WITH c AS (
  SELECT gs.guardian_id, count(DISTINCT gs.patient_id) AS children
  FROM guardianships gs JOIN patients p ON p.patient_id = gs.patient_id GROUP BY gs.guardian_id
), g AS (
  SELECT guardian_id, concat_ws(' ', name, lastname) AS full_name, number,
         CASE WHEN number IS NULL THEN 'missing' WHEN number = 0 THEN 'zero'
              WHEN number < 0 OR length(CAST(abs(number) AS VARCHAR)) <> 10 THEN 'not_ten_digits' END AS issue
  FROM guardians
)
SELECT g.guardian_id, g.full_name, g.number, g.issue, coalesce(c.children, 0) AS children
FROM g LEFT JOIN c ON c.guardian_id = g.guardian_id
WHERE g.issue IS NOT NULL
