-- Doses before the child's birth or after 2025-07-01.
SELECT d.record_id, d.patient_id, d.applied_date, p.birth_date,
       CASE WHEN d.applied_date < p.birth_date THEN 'before_birth' ELSE 'future' END AS anomaly,
       CAST(CASE WHEN d.applied_date < p.birth_date THEN date_diff('day', d.applied_date, p.birth_date)
            ELSE date_diff('day', DATE '2025-07-01', d.applied_date) END AS INTEGER) AS days_off
FROM doses d JOIN patients p ON p.patient_id = d.patient_id
WHERE d.applied_date < p.birth_date OR d.applied_date > DATE '2025-07-01'
