-- The readable bond-yield observations, with the value still as text.
WITH arrays AS (
    SELECT *, CASE WHEN json_valid(payload) THEN json_extract(payload, '$.observations[*]') END AS items
    FROM (SELECT DISTINCT * FROM yield_payloads)
),
items AS (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS entry_no FROM arrays)
SELECT payload_id, entry_no::INTEGER AS entry_no, fetched_at,
       TRY_CAST(item ->> '$.date' AS DATE) AS date_obs,
       regexp_replace(item ->> '$.value', $white_space, '', 'g') AS written
FROM items
WHERE regexp_full_match(item ->> '$.date', '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND year(date_obs) > 0
  AND regexp_full_match(written, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND abs(TRY_CAST(written AS DOUBLE)) <= 999
