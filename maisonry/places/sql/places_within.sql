-- The communes within 5 km of each register line; 5 km is under 0.05 degrees of latitude.
SELECT a.line_id, b.code_insee, $great_circle_km AS distance_km
FROM (SELECT line_id, latitude, longitude FROM $register_lines WHERE located) a
JOIN $located_communes b ON b.latitude BETWEEN a.latitude - 0.05 AND a.latitude + 0.05
WHERE distance_km <= 5
