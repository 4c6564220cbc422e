-- The commune codes offered by the portal's folder listings.
WITH pieces AS (
    SELECT page_id, annee, departement, unnest(string_split(body, '.csv')) AS piece,
           generate_subscripts(string_split(body, '.csv'), 1) AS piece_no
    FROM portal_pages
    WHERE kind = 'index'
)
SELECT page_id, piece_no::INTEGER AS piece_no, annee,
       repeat('0', 2 - length(departement)) || departement AS departement,
       regexp_replace(string_split(piece, '>')[-1], $white_space, '', 'g') AS code
FROM pieces
WHERE contains(piece, '>') AND length(code) = 5 AND (regexp_full_match(code, '[0-9]+') OR code LIKE '2%')
