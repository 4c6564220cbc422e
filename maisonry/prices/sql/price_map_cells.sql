-- Median prices on map grids of three sizes.
SELECT cells_per_degree,
       floor(longitude * cells_per_degree)::INTEGER AS cell_x, floor(latitude * cells_per_degree)::INTEGER AS cell_y,
       annee, type_bien, count(*) AS nb_transactions, median(prix_m2) AS prix_m2_median
FROM (SELECT *, unnest([4, 32, 256]) AS cells_per_degree FROM $valid_sales WHERE located)
GROUP BY ALL
HAVING count(*) >= 3
