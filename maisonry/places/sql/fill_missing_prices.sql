-- Prices spread to unpriced neighbours in five waves. Each step repeats everything priced so far.
WITH RECURSIVE around AS MATERIALIZED $neighbouring_communes,
priced AS (
    SELECT code_insee, annee, type_bien, median(prix_m2) AS prix_m2, 0 AS wave, 0 AS step
    FROM $valid_sales SEMI JOIN $located_communes USING (code_insee)
    GROUP BY ALL
    HAVING count(*) >= 3
    UNION ALL
    (
        SELECT * REPLACE (step + 1 AS step) FROM priced WHERE step < 5
        UNION ALL
        SELECT other, p.annee, p.type_bien, avg(p.prix_m2), p.step + 1, p.step + 1
        FROM priced p
        JOIN around USING (code_insee)
        ANTI JOIN priced own ON (own.code_insee, own.annee, own.type_bien) = (other, p.annee, p.type_bien)
        WHERE p.step < 5
        GROUP BY ALL
    )
)
SELECT * EXCLUDE (step) FROM priced WHERE step = 5
