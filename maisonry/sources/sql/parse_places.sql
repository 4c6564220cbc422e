-- One row per place in the gazetteer's answers.
SELECT payload_id, entry_no, departement, code, nom, TRY_CAST(population AS BIGINT) AS population,
       longitude, latitude, geom
FROM $place_entries
