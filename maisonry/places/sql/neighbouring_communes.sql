-- Ordered pairs of different communes at most 15 km apart; 15 km is under 0.14 degrees of latitude.
WITH located AS $located_communes
SELECT a.code_insee, b.code_insee AS other
FROM located a JOIN located b ON b.latitude BETWEEN a.latitude - 0.14 AND a.latitude + 0.14
WHERE a.code_insee <> b.code_insee AND $great_circle_km <= 15
