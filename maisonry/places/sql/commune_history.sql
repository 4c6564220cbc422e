-- The dated versions of each commune's name and population.
WITH sightings AS (
    SELECT code, fetched_at, nom, population
    FROM $place_entries
    WHERE offence IS NULL
    QUALIFY row_number() OVER (PARTITION BY code, fetched_at ORDER BY payload_id DESC, entry_no DESC) = 1
),
filled AS (
    SELECT * REPLACE (last_value(population IGNORE NULLS) OVER (PARTITION BY code ORDER BY fetched_at) AS population)
    FROM sightings
),
changes AS (
    SELECT *
    FROM filled
    WINDOW history AS (PARTITION BY code ORDER BY fetched_at)
    QUALIFY nom IS DISTINCT FROM lag(nom) OVER history OR population IS DISTINCT FROM lag(population) OVER history
)
SELECT code AS code_insee, (row_number() OVER history)::INTEGER AS version_no, nom, population::INTEGER AS population,
       fetched_at AS valid_from, lead(fetched_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY code ORDER BY fetched_at)
