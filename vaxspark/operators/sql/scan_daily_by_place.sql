-- Daily resolved sightings per place of the resolving beacon, with distinct children.
WITH e AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS k FROM scan_events) WHERE k = 1
), b AS (
  SELECT uuid, major, minor, arg_min_null(lugar, id_beacon) AS lugar, arg_min_null(patient_id, id_beacon) AS patient_id
  FROM beacons WHERE uuid IS NOT NULL AND major IS NOT NULL AND minor IS NOT NULL
  GROUP BY uuid, major, minor
)
SELECT b.lugar, CAST(timezone('UTC', e.scanned_at) AS DATE) AS day, count(*) AS scans, count(DISTINCT p.patient_id) AS children
FROM e
JOIN b ON b.uuid = e.uuid AND b.major = e.major AND b.minor = e.minor
JOIN patients p ON p.patient_id = b.patient_id
GROUP BY 1, 2
