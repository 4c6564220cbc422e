-- The communes that resemble each spelling in the register, by counting every shared trigram.
WITH spellings AS (SELECT DISTINCT nom_commune AS text FROM $register_lines),
words AS (
    SELECT text, '  ' || unnest(regexp_extract_all(lower(text), '[\pL\p{Nd}]+')) || ' ' AS word
    FROM (SELECT text FROM spellings UNION SELECT nom FROM communes)
),
grams AS (
    SELECT *, count(*) OVER (PARTITION BY text) AS size
    FROM (SELECT DISTINCT text, substr(word, unnest(range(1, length(word) - 1)), 3) AS gram FROM words)
),
pairs AS (
    SELECT q.text AS query_text, n.text AS nom, count(*) / (any_value(q.size + n.size) - count(*)) AS similarity
    FROM grams q JOIN grams n USING (gram)
    WHERE q.text IN (SELECT text FROM spellings)
    GROUP BY ALL
)
SELECT query_text, code_insee, nom, similarity,
       row_number() OVER (PARTITION BY query_text ORDER BY similarity DESC, code_insee)::INTEGER AS place
FROM pairs JOIN communes USING (nom)
WHERE similarity >= 0.3
