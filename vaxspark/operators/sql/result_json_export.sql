-- Every dose as one JSON object: ISO dates, NULL fields kept as null.
SELECT record_id,
       CAST(to_json(struct_pack(record_id := record_id, patient_id := patient_id, vaccine_id := vaccine_id,
                                worker_id := worker_id, applied_date := applied_date, dose_applied := dose_applied,
                                lot_number := lot_number, clinic_location := clinic_location)) AS VARCHAR) AS line
FROM doses
