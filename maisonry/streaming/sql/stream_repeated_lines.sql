-- The sets of register lines that differ only in id and time of arrival.
SELECT first_line_id, id_mutation, copies, first_received_at, last_received_at
FROM (
    SELECT * EXCLUDE (line_id, received_at), min(line_id) AS first_line_id, count(*) AS copies,
           min(received_at) AS first_received_at, max(received_at) AS last_received_at
    FROM mutations
    GROUP BY ALL
)
WHERE copies > 1
