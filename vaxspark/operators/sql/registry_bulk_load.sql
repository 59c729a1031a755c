-- Loading every table twice into an empty registry: first pass inserts each key once, second finds all existing.
WITH t AS (
  SELECT 'patients' AS "table", count(*) AS n, count(DISTINCT patient_id) AS k, count(*) - count(patient_id) AS free FROM patients
  UNION ALL SELECT 'guardians', count(*), count(DISTINCT guardian_id), count(*) - count(guardian_id) FROM guardians
  UNION ALL SELECT 'guardianships', count(*), count(DISTINCT relation_id), count(*) - count(relation_id) FROM guardianships
  UNION ALL SELECT 'staff', count(*), count(DISTINCT worker_id), count(*) - count(worker_id) FROM staff
  UNION ALL SELECT 'vaccines', count(*), count(DISTINCT id_vaccine), count(*) - count(id_vaccine) FROM vaccines
  UNION ALL SELECT 'schedule_steps', count(*), count(DISTINCT id_scheme), count(*) - count(id_scheme) FROM schedule_steps
  UNION ALL SELECT 'doses', count(*), count(DISTINCT record_id), count(*) - count(record_id) FROM doses
  UNION ALL SELECT 'beacons', count(*), count(DISTINCT id_beacon), count(*) - count(id_beacon) FROM beacons
), rows AS (
  SELECT "table", 1 AS pass, 'inserted' AS action, k + free AS rows FROM t WHERE n > 0
  UNION ALL SELECT "table", 1, 'duplicate', n - free - k FROM t WHERE n > free + k
  UNION ALL SELECT "table", 2, 'existing', n - free FROM t WHERE n > free
  UNION ALL SELECT "table", 2, 'inserted', free FROM t WHERE free > 0
)
SELECT "table", CAST(pass AS INTEGER) AS pass, action, rows FROM rows
