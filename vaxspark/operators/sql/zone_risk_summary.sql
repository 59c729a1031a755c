-- Zones per tier of the all-time risk map.
WITH m AS (
  SELECT count(*) AS cases FROM doses WHERE clinic_location IS NOT NULL GROUP BY clinic_location
)
SELECT count(*) FILTER (WHERE cases >= 10) AS high_zones,
       count(*) FILTER (WHERE cases >= 4 AND cases < 10) AS medium_zones,
       count(*) FILTER (WHERE cases < 4) AS low_zones,
       count(*) AS total_zones
FROM m
