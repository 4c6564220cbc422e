-- The communes whose centre is a position on Earth.
SELECT code_insee, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude
FROM communes
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
