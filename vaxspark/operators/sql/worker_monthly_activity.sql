-- Doses per worker and calendar month, with the worker's role.
SELECT d.worker_id,
       CASE WHEN s.worker_id IS NULL THEN NULL ELSE coalesce(s.role, 'Sin rol') END AS role,
       CAST(date_trunc('month', d.applied_date) AS DATE) AS period_start,
       count(*) AS doses_applied, count(DISTINCT d.patient_id) AS unique_patients
FROM doses d LEFT JOIN staff s ON s.worker_id = d.worker_id
WHERE d.worker_id IS NOT NULL
GROUP BY 1, 2, 3
