-- uses: household_map
SELECT
    f.pin_id[8:] AS friend_id, h.pin_id AS household_id,
    2 * 6371000 * asin(least(1, sqrt(
        sin(radians(h.latitude - f.latitude) / 2) ** 2
        + cos(radians(f.latitude)) * cos(radians(h.latitude)) * sin(radians(h.longitude - f.longitude) / 2) ** 2
    ))) AS distance_m,
    f.unit_id = h.unit_id AS same_unit, h.status
FROM household_map f JOIN household_map h ON h.latitude BETWEEN f.latitude - 0.01 AND f.latitude + 0.01
WHERE f.is_friend AND f.drawable AND NOT h.is_friend AND h.drawable AND distance_m <= 1000
