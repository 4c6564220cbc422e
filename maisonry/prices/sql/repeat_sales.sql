-- Successive sales of the same dwelling.
WITH counted AS (
    SELECT *
    FROM $valid_sales
    WHERE date_mutation IS NOT NULL AND id_parcelle IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY id_parcelle, lot1_numero, type_bien, date_mutation)
)
SELECT line_id, lag(line_id) OVER history AS previous_line_id, id_parcelle, type_bien, date_mutation,
       (date_mutation - lag(date_mutation) OVER history)::INTEGER AS days_held,
       prix_m2 / lag(prix_m2) OVER history AS price_ratio
FROM counted
WINDOW history AS (PARTITION BY id_parcelle, lot1_numero, type_bien ORDER BY date_mutation)
QUALIFY previous_line_id IS NOT NULL
