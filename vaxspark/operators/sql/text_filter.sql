-- Staff cards containing the term 'enfermero', ignoring case.
WITH c AS (
  SELECT worker_id,
         concat_ws(' ', name, lastname,
                   'EMP' || lpad(CAST(worker_id AS VARCHAR), CAST(greatest(3, length(CAST(worker_id AS VARCHAR))) AS INTEGER), '0'),
                   coalesce(role, 'Sin rol'), mail) AS card_text
  FROM staff
)
SELECT worker_id, card_text FROM c WHERE contains(lower(card_text), 'enfermero')
