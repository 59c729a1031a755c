-- Retiring catalogue vaccines without schedule steps: doses and steps removed per vaccine.
SELECT v.id_vaccine, true AS found,
       (SELECT count(*) FROM doses d WHERE d.vaccine_id = v.id_vaccine) AS doses_removed,
       (SELECT count(*) FROM schedule_steps s WHERE s.vaccine_id = v.id_vaccine) AS steps_removed
FROM vaccines v
WHERE v.id_vaccine NOT IN (SELECT vaccine_id FROM schedule_steps WHERE vaccine_id IS NOT NULL)
