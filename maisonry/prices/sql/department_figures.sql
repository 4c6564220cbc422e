-- The summary of a group of commune prices, in whole euros.
{
    nb_communes: count(DISTINCT code_insee),
    prix_m2_median_moyen: round(sum((prix_m2_median * 100)::BIGINT) / (100 * count(*)))::DECIMAL(10, 0),
    prix_m2_min: round(min(prix_m2_median))::DECIMAL(10, 0),
    prix_m2_max: round(max(prix_m2_median))::DECIMAL(10, 0),
    total_transactions: sum(nb_transactions)::BIGINT
}
