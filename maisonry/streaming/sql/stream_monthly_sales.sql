-- Monthly volume and mean price per department and type, with the lines that came over 90 days late.
SELECT departement, type_bien, mois, count(*) AS nb_transactions, avg(prix_m2) AS prix_m2_moyen,
       count(*) FILTER (make_timestamp(epoch_us(received_at))::DATE - date_mutation > 90) AS n_late,
       max(received_at) AS last_received_at
FROM $valid_sales
WHERE mois IS NOT NULL
GROUP BY ALL
