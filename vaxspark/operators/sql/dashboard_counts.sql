-- Children, vaccine types and doses given on 2025-07-01.
SELECT (SELECT count(*) FROM patients) AS total_patients,
       (SELECT count(*) FROM vaccines) AS total_vaccines,
       (SELECT count(*) FROM doses WHERE applied_date = DATE '2025-07-01') AS applications_today
