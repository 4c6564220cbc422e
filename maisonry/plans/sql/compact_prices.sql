-- The newest stored price of each key, and how many rows had that key.
SELECT code_insee, annee, trimestre, type_bien, id, prix_m2_moyen, prix_m2_median, nb_transactions, source, loaded_at,
       count(*) OVER same_key AS copies
FROM prix_immobilier
WINDOW same_key AS (PARTITION BY code_insee, annee, trimestre, type_bien)
QUALIFY row_number() OVER (same_key ORDER BY loaded_at DESC NULLS LAST, id DESC) = 1
