-- The runs of missing months per series, by listing every expected month.
WITH observed AS $monthly_rates,
expected AS (
    SELECT source, duree_ans,
           unnest(generate_series(min(mois), (SELECT max(mois) FROM observed), INTERVAL 1 MONTH))::DATE AS mois
    FROM observed
    GROUP BY source, duree_ans
),
missing AS (
    SELECT *, mois - to_months(row_number() OVER (PARTITION BY source, duree_ans ORDER BY mois)) AS run
    FROM expected ANTI JOIN observed USING (source, duree_ans, mois)
)
SELECT source, duree_ans, min(mois) AS gap_start, max(mois) AS gap_end, count(*)::INTEGER AS n_months,
       max(mois) = (SELECT max(mois) FROM observed) AS is_open
FROM missing
GROUP BY source, duree_ans, run
