-- Doses and distinct children per calendar month of 2024.
SELECT CAST(date_trunc('month', applied_date) AS DATE) AS period_start,
       strftime(date_trunc('month', applied_date), '%Y-%m') AS period_label,
       count(*) AS doses_applied,
       count(DISTINCT patient_id) AS unique_patients
FROM doses
WHERE applied_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY 1, 2
