-- Days a child was sighted while a vaccine's next step was due and allowed, and no dose of it was recorded that day.
WITH tag AS (
  SELECT uuid, major, minor, min(id_beacon) AS id_beacon FROM beacons GROUP BY 1, 2, 3
), seen AS (
  SELECT b.patient_id, CAST(e.scanned_at AT TIME ZONE 'UTC' AS DATE) AS day
  FROM scan_events e JOIN tag t ON t.uuid = e.uuid AND t.major = e.major AND t.minor = e.minor JOIN beacons b ON b.id_beacon = t.id_beacon
  UNION SELECT patient_id, CAST(scanned_at AT TIME ZONE 'UTC' AS DATE) FROM scan_log
), visit AS (
  SELECT s.patient_id, s.day, p.birth_date FROM seen s JOIN patients p ON p.patient_id = s.patient_id WHERE s.day >= p.birth_date
), step AS (
  SELECT s.*, row_number() OVER (PARTITION BY s.vaccine_id ORDER BY s.ideal_age_months, s.id_scheme) AS k FROM schedule_steps s
), state AS (
  SELECT v.patient_id, v.day, v.birth_date, c.id_vaccine, c.min_age_months, c.max_age_months,
         count(d.record_id) FILTER (d.applied_date < v.day) AS n, max(d.applied_date) FILTER (d.applied_date < v.day) AS latest,
         count(d.record_id) FILTER (d.applied_date = v.day) AS same_day
  FROM visit v CROSS JOIN vaccines c LEFT JOIN doses d ON d.patient_id = v.patient_id AND d.vaccine_id = c.id_vaccine
  GROUP BY ALL
), aged AS (
  SELECT *, (year(day) - year(birth_date)) * 12 + month(day) - month(birth_date) - CASE WHEN day(day) < day(birth_date) THEN 1 ELSE 0 END AS age FROM state
)
SELECT a.patient_id, a.day AS visit_date, a.id_vaccine AS vaccine_id, s.dose_number
FROM aged a JOIN step s ON s.vaccine_id = a.id_vaccine AND s.k = a.n + 1
WHERE a.same_day = 0 AND a.age >= s.ideal_age_months AND (a.min_age_months IS NULL OR a.age >= a.min_age_months)
  AND (a.max_age_months IS NULL OR a.age <= a.max_age_months)
  AND (a.latest IS NULL OR a.day - a.latest >= coalesce(s.min_interval_days, 0))
