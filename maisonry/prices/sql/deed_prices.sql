-- The price per square metre of whole deeds.
WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY id_mutation, id_parcelle, lot1_numero, type_bien, surface) = 1 AS is_first
    FROM $register_lines
    WHERE id_mutation IS NOT NULL AND nature_mutation = 'Vente' AND type_bien IS NOT NULL AND valeur > 0 AND surface > 0
)
SELECT id_mutation, min(date_mutation) AS date_mutation, count(*) AS n_lines,
       count(*) FILTER (is_first) AS n_dwellings, sum(surface) FILTER (is_first) AS surface, max(valeur) AS valeur,
       max(valeur) / sum(surface) FILTER (is_first) AS prix_m2
FROM lines
GROUP BY id_mutation
