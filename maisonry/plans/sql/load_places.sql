-- The communes after applying every sound gazetteer entry in order; a stored row is the first word on its code.
WITH words AS (
    SELECT *, 0 AS turn FROM communes
    UNION ALL BY NAME
    SELECT code AS code_insee, nom, departement, population::INTEGER AS population,
           latitude::DECIMAL(9, 6) AS latitude, longitude::DECIMAL(9, 6) AS longitude, geom, fetched_at AS updated_at,
           row_number() OVER (ORDER BY fetched_at, payload_id, entry_no) AS turn
    FROM $place_entries
    WHERE offence IS NULL
)
SELECT code_insee, arg_max(nom, turn) AS nom, first(departement ORDER BY turn) AS departement, max(region) AS region,
       arg_max(population, turn) AS population,
       arg_max(latitude, turn) AS latitude, arg_max(longitude, turn) AS longitude,
       arg_max(geom, turn) AS geom, arg_max(updated_at, turn) AS updated_at
FROM words
GROUP BY code_insee
