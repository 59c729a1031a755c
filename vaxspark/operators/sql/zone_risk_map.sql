-- All-time doses per non-NULL clinic location with the map tier.
SELECT clinic_location AS name, count(*) AS cases,
       CASE WHEN count(*) >= 10 THEN 'high' WHEN count(*) >= 4 THEN 'medium' ELSE 'low' END AS risk
FROM doses WHERE clinic_location IS NOT NULL
GROUP BY clinic_location
