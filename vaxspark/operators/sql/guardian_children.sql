-- Per guardian: contact and the distinct registered children linked.
WITH l AS (
  SELECT DISTINCT gs.guardian_id, gs.patient_id
  FROM guardianships gs JOIN patients p ON p.patient_id = gs.patient_id
), a AS (SELECT guardian_id, list_sort(list(patient_id)) AS ids FROM l GROUP BY guardian_id)
SELECT g.guardian_id, concat_ws(' ', g.name, g.lastname) AS full_name,
       CASE WHEN g.number IS NULL OR g.number = 0 THEN NULL ELSE CAST(g.number AS VARCHAR) END AS contact,
       CAST(coalesce(len(a.ids), 0) AS BIGINT) AS children,
       coalesce(a.ids, CAST([] AS BIGINT[])) AS patient_ids
FROM guardians g LEFT JOIN a ON a.guardian_id = g.guardian_id
