-- The catalogue numbered by name, then id.
SELECT id_vaccine, name, inventory, manufacturer, description, min_age_months, max_age_months,
       CAST(row_number() OVER (ORDER BY name NULLS LAST, id_vaccine) AS INTEGER) AS seq
FROM vaccines
