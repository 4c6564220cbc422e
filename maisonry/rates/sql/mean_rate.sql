-- The mean of a group of rates to three decimals. Whole thousandths keep the rounding of halves exact.
(round(sum((taux_moyen * 1000)::BIGINT) / count(*)) / 1000)::DECIMAL(5, 3)
