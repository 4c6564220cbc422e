-- Zones of neighbouring communes whose prices are within 15% of each other.
WITH RECURSIVE prices AS (SELECT * FROM $current_prices SEMI JOIN $located_communes USING (code_insee)),
around AS MATERIALIZED $neighbouring_communes,
links AS MATERIALIZED (
    SELECT p.code_insee, p.annee, p.type_bien, other
    FROM prices p
    JOIN around USING (code_insee)
    JOIN prices o ON o.code_insee = other AND o.annee = p.annee AND o.type_bien = p.type_bien
    WHERE p.prix_m2_median <= 1.15 * o.prix_m2_median AND o.prix_m2_median <= 1.15 * p.prix_m2_median
),
reach AS (
    SELECT code_insee, annee, type_bien, code_insee AS origin FROM prices
    UNION
    SELECT other, annee, type_bien, origin
    FROM reach JOIN links USING (code_insee, annee, type_bien)
    WHERE origin < other
)
SELECT code_insee, annee, type_bien, zone_code,
       count(*) OVER whole AS zone_size, avg(prix_m2_median) OVER whole AS zone_prix_m2
FROM (SELECT code_insee, annee, type_bien, min(origin) AS zone_code FROM reach GROUP BY ALL)
JOIN prices USING (code_insee, annee, type_bien)
WINDOW whole AS (PARTITION BY annee, type_bien, zone_code)
