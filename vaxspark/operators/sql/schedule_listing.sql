-- The official schedule with readable ages.
SELECT s.id_scheme, v.name AS vaccine_name, s.dose_number, s.ideal_age_months,
       CASE WHEN s.ideal_age_months = 0 THEN 'Al nacer'
            WHEN s.ideal_age_months >= 12 THEN CAST(s.ideal_age_months // 12 AS VARCHAR) || ' años'
            ELSE CAST(s.ideal_age_months AS VARCHAR) || ' meses' END AS age_label,
       CAST(row_number() OVER (ORDER BY s.ideal_age_months, s.id_scheme) AS INTEGER) AS seq
FROM schedule_steps s JOIN vaccines v ON v.id_vaccine = s.vaccine_id
