-- Estates of parcels that chains of deeds tie together.
WITH RECURSIVE holdings AS (
    SELECT DISTINCT id_mutation, id_parcelle
    FROM $register_lines
    WHERE id_mutation IS NOT NULL AND id_parcelle IS NOT NULL
),
links AS (SELECT DISTINCT a.id_parcelle, b.id_parcelle AS other FROM holdings a JOIN holdings b USING (id_mutation)),
reach AS (
    SELECT id_parcelle, id_parcelle AS origin FROM holdings
    UNION
    SELECT other, origin FROM reach JOIN links USING (id_parcelle) WHERE origin < other
),
members AS (SELECT id_parcelle, min(origin) AS group_parcelle FROM reach GROUP BY ALL),
estates AS (
    SELECT group_parcelle, count(DISTINCT id_parcelle) AS n_parcels, count(DISTINCT id_mutation) AS n_deeds
    FROM members JOIN holdings USING (id_parcelle)
    GROUP BY ALL
)
SELECT * FROM members JOIN estates USING (group_parcelle)
