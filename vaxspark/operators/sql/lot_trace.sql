-- Every dose of lot 'lt0625001', compared trimmed and ignoring case.
SELECT d.record_id, d.patient_id, p.first_name, p.last_name, d.vaccine_id, d.lot_number, d.applied_date, d.clinic_location
FROM doses d LEFT JOIN patients p ON p.patient_id = d.patient_id
WHERE lower(trim(d.lot_number)) = 'lt0625001'
