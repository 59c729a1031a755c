-- Removing re-registered children (every duplicate registration but the lowest id): rows removed per child.
WITH n AS (
  SELECT patient_id, birth_date,
         lower(regexp_replace(regexp_replace(first_name,
           '^[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),
           '[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS f,
         lower(regexp_replace(regexp_replace(last_name,
           '^[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),
           '[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS l
  FROM patients
), ids AS (
  SELECT patient_id FROM (
    SELECT patient_id, row_number() OVER (PARTITION BY f, l, birth_date ORDER BY patient_id) AS k,
           count(*) OVER (PARTITION BY f, l, birth_date) AS c
    FROM n) WHERE c >= 2 AND k > 1
)
SELECT ids.patient_id, true AS found,
       (SELECT count(*) FROM guardianships g WHERE g.patient_id = ids.patient_id) AS relations_removed,
       (SELECT count(*) FROM doses d WHERE d.patient_id = ids.patient_id) AS doses_removed,
       (SELECT count(*) FROM beacons b WHERE b.patient_id = ids.patient_id) AS beacons_removed
FROM ids
