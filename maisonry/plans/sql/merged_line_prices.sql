-- The price table, with commune names, after a load of the register lines that the caller has named "chosen".
WITH first_lines AS (
    SELECT code_insee, coalesce(nom_commune, code_insee) AS nom, coalesce(code_departement, '') AS departement
    FROM chosen
    QUALIFY line_id = min(line_id) OVER (PARTITION BY code_insee)
),
owners AS (
    SELECT code_insee, nom FROM communes
    UNION ALL
    SELECT code_insee, nom
    FROM first_lines ANTI JOIN communes USING (code_insee)
    WHERE length(code_insee) <= 10 AND length(nom) <= 200 AND length(departement) <= 3
),
versions AS (
    SELECT *, false AS is_fresh FROM $compact_prices
    UNION ALL BY NAME
    SELECT code_insee, annee, type_bien, unnest($price_figures), 'DVF' AS source, true AS is_fresh
    FROM $valid_sales SEMI JOIN chosen USING (line_id) SEMI JOIN owners USING (code_insee)
    GROUP BY code_insee, annee, type_bien
    HAVING count(*) >= 3
)
SELECT code_insee, annee, trimestre, type_bien,
       last(COLUMNS(['prix_m2_moyen', 'prix_m2_median', 'nb_transactions']) ORDER BY is_fresh),
       first(source ORDER BY is_fresh) AS source, nom
FROM versions LEFT JOIN owners USING (code_insee)
GROUP BY ALL
