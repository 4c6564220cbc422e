-- The correlation of each series' monthly moves with earlier moves of the bond yield.
WITH rates AS $monthly_rates,
bond AS $yields_by_month,
rate_moves AS (
    SELECT a.source, a.duree_ans, a.mois, a.taux - b.taux AS rate_move, unnest(range(7))::INTEGER AS lag_months
    FROM rates a
    JOIN rates b ON a.source = b.source AND a.duree_ans = b.duree_ans AND a.mois = b.mois + INTERVAL 1 MONTH
),
bond_moves AS (
    SELECT a.mois, a.quoted - b.quoted AS bond_move FROM bond a JOIN bond b ON a.mois = b.mois + INTERVAL 1 MONTH
)
SELECT source, duree_ans, lag_months, count(*) AS n_pairs,
       CASE WHEN count(DISTINCT rate_move) > 1 AND count(DISTINCT bond_move) > 1
            THEN corr(rate_move, bond_move) END AS correlation
FROM rate_moves r JOIN bond_moves b ON b.mois = r.mois - to_months(lag_months)
GROUP BY ALL
HAVING count(*) >= 12
