-- The ten dearest and ten cheapest communes per department, year and type.
SELECT departement, annee, type_bien, side,
       row_number() OVER (
           PARTITION BY departement, annee, type_bien, side ORDER BY direction * prix_m2_median, code_insee
       )::INTEGER AS place,
       code_insee, nom, prix_m2_median
FROM (SELECT *, unnest(['dearest', 'cheapest']) AS side, unnest([-1, 1]) AS direction FROM $current_prices)
JOIN communes USING (code_insee)
QUALIFY place <= 10
