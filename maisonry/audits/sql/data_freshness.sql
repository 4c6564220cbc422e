-- When each source was last loaded, and how much it holds.
SELECT 'DVF ' || annee AS source, max(loaded_at) AS derniere_maj,
       count(DISTINCT code_insee) AS communes, sum(nb_transactions)::BIGINT AS transactions
FROM (VALUES (2024), (2025)) years (annee) LEFT JOIN (FROM prix_immobilier WHERE source = 'DVF') USING (annee)
GROUP BY annee
UNION ALL BY NAME
SELECT 'OAT' AS source, max(updated_at) AS derniere_maj, count(*) AS transactions FROM oat_historique
UNION ALL BY NAME
SELECT 'Taux crédit' AS source, max(scraped_at) AS derniere_maj, count(*) AS transactions FROM taux_nationaux
