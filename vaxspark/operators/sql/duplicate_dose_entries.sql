-- Groups of doses equal in child, vaccine, date and label (NULL label equal to NULL).
SELECT patient_id, vaccine_id, applied_date, dose_applied, count(*) AS copies,
       list_sort(list(record_id)) AS record_ids, min(record_id) AS kept_record_id
FROM doses
WHERE patient_id IS NOT NULL AND vaccine_id IS NOT NULL
GROUP BY patient_id, vaccine_id, applied_date, dose_applied
HAVING count(*) >= 2
