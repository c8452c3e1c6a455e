-- uses: household_map
WITH pairs AS (
    SELECT
        p.pin_id, p.unit_id, n.pin_id AS neighbour_id,
        2 * 6371000 * asin(least(1, sqrt(
            sin(radians(n.latitude - p.latitude) / 2) ** 2
            + cos(radians(p.latitude)) * cos(radians(n.latitude)) * sin(radians(n.longitude - p.longitude) / 2) ** 2
        ))) AS distance_m,
        p.unit_id = n.unit_id AS same_unit, n.status
    FROM household_map p JOIN household_map n ON p.pin_id <> n.pin_id
    WHERE p.drawable AND n.drawable
)
SELECT
    pin_id, row_number() OVER (PARTITION BY pin_id ORDER BY round(distance_m * 1000), neighbour_id)::INT AS seq,
    * EXCLUDE (pin_id)
FROM pairs
QUALIFY seq <= 5
