-- Staff head count per role, missing roles as 'Sin rol'.
SELECT coalesce(role, 'Sin rol') AS role, count(*) AS members FROM staff GROUP BY 1
