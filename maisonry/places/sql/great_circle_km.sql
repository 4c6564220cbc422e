-- The haversine distance between rows a and b.
2 * 6371 * asin(least(1, sqrt(
    sin(radians(a.latitude - b.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ** 2
)))
