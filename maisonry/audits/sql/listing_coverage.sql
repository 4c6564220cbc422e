-- Listed sale files against fetched ones.
WITH mentions AS (
    SELECT annee, departement, code, page_id FROM $listing_codes WHERE annee IS NOT NULL AND departement IS NOT NULL
    UNION ALL BY NAME
    SELECT path[:4]::SMALLINT AS annee, split_part(path, '/', 3) AS departement, split_part(path, '/', 4)[:-5] AS code,
           file_id, CASE WHEN octet_length(content) > 0 THEN fetched_at END AS landed_at
    FROM mutation_files
    WHERE regexp_full_match(path, '[0-9]{4}/communes/[^/]+/[^/]+\.csv')
)
SELECT annee, departement, code, count(DISTINCT page_id) AS n_listings, count(file_id) AS n_fetches,
       max(landed_at) AS last_landed_at,
       CASE WHEN n_listings = 0 THEN 'unlisted' WHEN n_fetches = 0 THEN 'missing'
            WHEN last_landed_at IS NULL THEN 'empty' ELSE 'landed' END AS status
FROM mentions
GROUP BY annee, departement, code
