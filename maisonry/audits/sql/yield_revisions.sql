-- How each month's bond yield was revised from download to download.
WITH steps AS (
    SELECT *, abs(valeur - lag(valeur) OVER (PARTITION BY date_obs ORDER BY fetched_at, payload_id)) AS revision
    FROM $monthly_yields
)
SELECT date_obs, count(*) AS n_payloads,
       first(valeur ORDER BY fetched_at, payload_id) AS first_valeur,
       last(valeur ORDER BY fetched_at, payload_id) AS last_valeur,
       count(*) FILTER (revision > 0) AS n_revisions, coalesce(max(revision), 0)::DECIMAL(7, 3) AS largest_revision,
       max(fetched_at) FILTER (revision > 0) AS last_revised_at
FROM steps
GROUP BY date_obs
