-- The stored bond yields, with each downloaded month replaced by its newest value.
WITH loaded AS (
    SELECT date_obs, last(valeur ORDER BY fetched_at, payload_id) AS valeur, 'FRED/OCDE' AS source,
           max(fetched_at) AS updated_at
    FROM $monthly_yields
    GROUP BY date_obs
)
SELECT * FROM loaded UNION ALL SELECT * FROM oat_historique ANTI JOIN loaded USING (date_obs)
