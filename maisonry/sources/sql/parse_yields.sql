-- One row per readable bond-yield observation.
SELECT payload_id, entry_no, fetched_at, date_obs, written::DOUBLE AS valeur FROM $yield_observations
