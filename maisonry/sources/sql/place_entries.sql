-- Every object in the gazetteer's answers, with the first rule of the communes table that it breaks.
WITH arrays AS (
    SELECT *, CASE WHEN json_valid(payload) THEN json_extract(payload, '$[*]') END AS items FROM place_payloads
),
items AS (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS entry_no FROM arrays)
SELECT payload_id, fetched_at, entry_no::INTEGER AS entry_no,
       repeat('0', 2 - length(departement)) || departement AS departement,
       CASE WHEN json_type(item, '$.code') = 'VARCHAR' THEN item ->> '$.code' END AS code,
       CASE WHEN json_type(item, '$.nom') = 'VARCHAR' THEN item ->> '$.nom' END AS nom,
       CASE WHEN json_type(item, '$.population') IN ('BIGINT', 'UBIGINT')
            THEN (item ->> '$.population')::HUGEINT END AS population,
       CASE WHEN json_type(item, '$.centre.coordinates[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (item ->> '$.centre.coordinates[0]')::DOUBLE END AS longitude,
       CASE WHEN json_type(item, '$.centre.coordinates[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (item ->> '$.centre.coordinates[1]')::DOUBLE END AS latitude,
       CASE WHEN longitude + latitude IS NOT NULL THEN {lon: longitude, lat: latitude, srid: 4326} END AS geom,
       CASE WHEN code IS NULL OR nom IS NULL THEN 'null_value'
            WHEN length(code) > 10 OR length(nom) > 200 OR length(departement) > 3 THEN 'too_long'
            WHEN population NOT BETWEEN -2147483648 AND 2147483647
                 OR greatest(abs(longitude), abs(latitude)) >= 999.9999995 THEN 'out_of_range' END AS offence
FROM items
WHERE json_type(item) = 'OBJECT'
