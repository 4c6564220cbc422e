-- Register lines by the first cleaning rule that they fail.
WITH judged AS (
    SELECT annee, departement,
           CASE WHEN code_insee IS NULL THEN 'no_commune'
                WHEN nature_mutation IS DISTINCT FROM 'Vente' THEN 'not_sale'
                WHEN type_bien IS NULL THEN 'not_dwelling'
                WHEN valeur IS NULL OR surface IS NULL THEN 'unreadable'
                WHEN valeur <= 0 THEN 'price'
                WHEN surface NOT BETWEEN 9 AND 1000 THEN 'area'
                WHEN prix_m2 NOT BETWEEN 300 AND 50000 THEN 'unit_price'
                ELSE 'valid' END AS outcome
    FROM $register_lines
)
SELECT annee, departement, outcome, count(*) AS n_lines,
       count(*) / sum(count(*)) OVER (PARTITION BY annee, departement) AS share
FROM judged
GROUP BY annee, departement, outcome
