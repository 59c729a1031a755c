-- Per child, place and day: resolved sightings, first and last sighting, minutes between.
WITH e AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS k FROM scan_events) WHERE k = 1
), b AS (
  SELECT uuid, major, minor, arg_min_null(lugar, id_beacon) AS lugar, arg_min_null(patient_id, id_beacon) AS patient_id
  FROM beacons WHERE uuid IS NOT NULL AND major IS NOT NULL AND minor IS NOT NULL
  GROUP BY uuid, major, minor
), s AS (
  SELECT p.patient_id, b.lugar, CAST(timezone('UTC', e.scanned_at) AS DATE) AS day, timezone('UTC', e.scanned_at) AS scanned_at
  FROM e JOIN b ON b.uuid = e.uuid AND b.major = e.major AND b.minor = e.minor
  JOIN patients p ON p.patient_id = b.patient_id
)
SELECT patient_id, lugar, day, count(*) AS sightings, min(scanned_at) AS first_seen, max(scanned_at) AS last_seen,
       CAST(floor((epoch_us(max(scanned_at)) - epoch_us(min(scanned_at))) / 60000000) AS BIGINT) AS minutes_present
FROM s GROUP BY 1, 2, 3
