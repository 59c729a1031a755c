-- Children sighted in 2024 within two hours after a child who never had vaccine 7, at the same place.
WITH tag AS (
  SELECT uuid, major, minor, min(id_beacon) AS id_beacon FROM beacons GROUP BY 1, 2, 3
), seen AS (
  SELECT DISTINCT e.event_id, b.patient_id, b.lugar, e.scanned_at
  FROM scan_events e JOIN tag t ON t.uuid = e.uuid AND t.major = e.major AND t.minor = e.minor
  JOIN beacons b ON b.id_beacon = t.id_beacon JOIN patients p ON p.patient_id = b.patient_id
  WHERE CAST(e.scanned_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
), sick AS (
  SELECT patient_id FROM patients WHERE patient_id NOT IN (SELECT patient_id FROM doses WHERE vaccine_id = 7 AND patient_id IS NOT NULL)
), exposed AS (
  SELECT o.patient_id, min(o.scanned_at) AS first_exposed_at, count(DISTINCT o.event_id) AS exposures, count(DISTINCT c.patient_id) AS cases_met
  FROM seen o JOIN seen c ON c.lugar = o.lugar AND o.scanned_at BETWEEN c.scanned_at AND c.scanned_at + INTERVAL 120 MINUTE
  WHERE c.patient_id IN (FROM sick) AND o.patient_id NOT IN (FROM sick)
  GROUP BY 1
)
SELECT e.*, (SELECT count(*) FROM doses d WHERE d.patient_id = e.patient_id AND d.vaccine_id = 7
             AND d.applied_date < CAST(e.first_exposed_at AT TIME ZONE 'UTC' AS DATE)) AS doses_before
FROM exposed e
