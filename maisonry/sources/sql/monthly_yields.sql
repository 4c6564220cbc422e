-- Each download's mean yield per month. Whole billionths keep the rounding of halves exact.
WITH months AS (
    SELECT payload_id, fetched_at, date_trunc('month', date_obs)::DATE AS date_obs,
           sum((written::DECIMAL(20, 9) * 1000000000)::BIGINT) AS total, count(*) AS n
    FROM $yield_observations
    WHERE date_obs >= DATE '2015-01-01'
    GROUP BY ALL
)
SELECT payload_id, fetched_at, date_obs, (round(total / (n * 1000000)) / 1000)::DECIMAL(6, 3) AS valeur FROM months
