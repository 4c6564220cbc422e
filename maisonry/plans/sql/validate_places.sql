-- The verdict on every gazetteer entry.
SELECT payload_id, entry_no, code,
       CASE WHEN offence IS NOT NULL THEN offence
            WHEN entry_no < max(entry_no) OVER (PARTITION BY payload_id, code, offence) THEN 'duplicate'
            ELSE 'valid' END AS verdict
FROM $place_entries
