-- The stored figures of a group of sales. Prices from 256 up are whole multiples of 2^-44, so the sum is exact.
{
    prix_m2_moyen: printf('%.2f', sum((prix_m2 * 2 ** 44)::BIGINT)::VARCHAR::DOUBLE / 2 ** 44 / count(*))::DOUBLE,
    prix_m2_median: printf('%.2f', (quantile_disc(prix_m2, 0.5) - quantile_disc(-prix_m2, 0.5)) / 2)::DECIMAL(10, 2),
    nb_transactions: count(*)
}
