-- The year of sales that each catalogue answer calls for.
WITH answers AS (
    SELECT page_id, CASE WHEN json_valid(body) THEN body::JSON END AS answer,
           CASE WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'default'
                WHEN NOT json_exists(answer, '$.last_modified') THEN 'missing'
                WHEN json_type(answer, '$.last_modified') = 'VARCHAR'
                     AND regexp_matches(answer ->> '$.last_modified', '^[0-9]{4}') THEN 'catalog'
                ELSE 'default' END AS basis
    FROM portal_pages
    WHERE kind = 'catalog'
)
SELECT page_id,
       if(basis = 'catalog', left(answer ->> '$.last_modified', 4)::INTEGER - 1, 2025)::SMALLINT AS annee,
       basis
FROM answers
