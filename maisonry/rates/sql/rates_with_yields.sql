-- Every stored rate beside the mean bond yield of its month.
SELECT r.*, oat FROM taux_nationaux r LEFT JOIN $yields_by_month ON mois = date_trunc('month', date_obs)
