-- Staff numbered by role (missing last), name, id, with initials and codes.
SELECT worker_id, name, coalesce(lastname, '') AS lastname, coalesce(role, 'Sin rol') AS role, mail,
       concat_ws('', upper(substr(name, 1, 1)),
                 CASE WHEN lastname IS NOT NULL AND lastname <> '' THEN upper(substr(lastname, 1, 1)) END) AS initials,
       'EMP' || lpad(CAST(worker_id AS VARCHAR), CAST(greatest(3, length(CAST(worker_id AS VARCHAR))) AS INTEGER), '0') AS code,
       CAST(row_number() OVER (ORDER BY role ASC NULLS LAST, name ASC NULLS LAST, worker_id) AS INTEGER) AS seq
FROM staff
