-- The stored prices without a commune.
SELECT id, code_insee, annee, trimestre, type_bien, nb_transactions
FROM prix_immobilier ANTI JOIN communes USING (code_insee)
