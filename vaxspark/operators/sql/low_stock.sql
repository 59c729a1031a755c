-- The four vaccines with least stock, unknown stock last.
SELECT CAST(row_number() OVER (ORDER BY inventory ASC NULLS LAST, id_vaccine) AS INTEGER) AS rank,
       id_vaccine, name, inventory
FROM vaccines
ORDER BY inventory ASC NULLS LAST, id_vaccine
LIMIT 4
