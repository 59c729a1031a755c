-- Every child's card on 2025-07-01: each scheduled dose with its ideal date, the date given and its state.
WITH step AS (
  SELECT s.*, v.name, v.max_age_months,
         row_number() OVER (PARTITION BY s.vaccine_id ORDER BY s.ideal_age_months, s.id_scheme) AS k
  FROM schedule_steps s JOIN vaccines v ON v.id_vaccine = s.vaccine_id
), dose AS (
  SELECT patient_id, vaccine_id, applied_date, row_number() OVER (PARTITION BY patient_id, vaccine_id ORDER BY applied_date, record_id) AS k
  FROM doses
), entry AS (
  SELECT p.patient_id, s.ideal_age_months, s.id_scheme, s.name, s.dose_number, d.applied_date,
         CAST(p.birth_date + to_months(s.ideal_age_months) AS DATE) AS ideal, s.max_age_months,
         (2025 - year(p.birth_date)) * 12 + 7 - month(p.birth_date) - CASE WHEN 1 < day(p.birth_date) THEN 1 ELSE 0 END AS age
  FROM patients p CROSS JOIN step s LEFT JOIN dose d ON d.patient_id = p.patient_id AND d.vaccine_id = s.vaccine_id AND d.k = s.k
), judged AS (
  SELECT *, CASE WHEN applied_date IS NOT NULL THEN 'given' WHEN age > max_age_months THEN 'too_old'
                 WHEN ideal < DATE '2025-07-01' THEN 'overdue' ELSE 'upcoming' END AS state
  FROM entry
)
SELECT patient_id, count(*) FILTER (state = 'overdue') = 0 AS up_to_date,
       list(struct_pack(id_scheme := id_scheme, vaccine_name := name, dose_number := dose_number, ideal_date := ideal, given_date := applied_date, state := state)
            ORDER BY ideal_age_months, id_scheme) AS steps
FROM judged GROUP BY patient_id
