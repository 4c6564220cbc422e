-- Each publisher's forecastable series, with a filled regressor and six future months.
WITH months AS (
    SELECT source, duree_ans, date_trunc('month', date_obs)::DATE AS ds, avg(taux_moyen) AS y, oat
    FROM $rates_with_yields
    WHERE duree_ans IN (10, 15, 20, 25)
    GROUP BY ALL
),
observed AS (
    SELECT source, duree_ans, ds, false AS is_future, y,
           CASE WHEN count(oat) OVER series > 5 THEN last_value(oat IGNORE NULLS) OVER (series ORDER BY ds) END AS oat
    FROM months
    WINDOW series AS (PARTITION BY source, duree_ans)
    QUALIFY count(*) OVER series >= 12
)
SELECT * FROM observed
UNION ALL
SELECT source, duree_ans, (max(ds) + to_months(unnest(range(1, 7))))::DATE, true, NULL, arg_max(oat, ds)
FROM observed
GROUP BY source, duree_ans
