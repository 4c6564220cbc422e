-- The rows that two runs of seeding add to an empty store, and leave in it.
WITH seeded (table_name, n) AS (
    VALUES ('communes', (SELECT count(*) FROM communes)),
           ('taux_nationaux', (SELECT count(*) FROM taux_nationaux)),
           ('oat_historique', (SELECT count(*) FROM oat_historique)),
           ('prix_immobilier', 0), ('predictions_taux', 0), ('run_log', 0)
)
SELECT unnest([1, 2]) AS run_no, table_name, unnest([n, 0]) AS rows_added, n AS rows_stored FROM seeded
