-- Beacon lookup triples shared by several tags.
WITH g AS (
  SELECT uuid, major, minor, count(*) AS tags, list_sort(list(id_beacon)) AS beacon_ids,
         min(id_beacon) AS resolving_beacon, arg_min_null(patient_id, id_beacon) AS resolving_patient
  FROM beacons WHERE uuid IS NOT NULL AND major IS NOT NULL AND minor IS NOT NULL
  GROUP BY uuid, major, minor HAVING count(*) >= 2
), s AS (
  SELECT g.uuid, g.major, g.minor, list_sort(list(DISTINCT b.patient_id)) AS shadowed
  FROM g JOIN beacons b ON b.uuid = g.uuid AND b.major = g.major AND b.minor = g.minor
  WHERE b.id_beacon <> g.resolving_beacon AND b.patient_id IS NOT NULL
    AND (g.resolving_patient IS NULL OR b.patient_id <> g.resolving_patient)
  GROUP BY 1, 2, 3
)
SELECT g.*, coalesce(s.shadowed, CAST([] AS BIGINT[])) AS shadowed_patients
FROM g LEFT JOIN s ON s.uuid = g.uuid AND s.major = g.major AND s.minor = g.minor
