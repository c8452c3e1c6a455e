-- uses: household_map
SELECT
    unit_id, zoom::INT AS zoom,
    floor(256 * 2 ** zoom * (p.longitude + 180) / 360 / 40)::BIGINT AS cell_x,
    floor(256 * 2 ** zoom * (0.5 - ln(tan(pi() / 4 + phi / 2)) / (2 * pi())) / 40)::BIGINT AS cell_y,
    count(*) AS pin_count, avg(p.latitude) AS latitude, avg(p.longitude) AS longitude,
    min(p.latitude) AS south, max(p.latitude) AS north, min(p.longitude) AS west, max(p.longitude) AS east
FROM (
    SELECT *, unnest(range(20)) AS zoom, radians(least(greatest(latitude, -85.0511287798), 85.0511287798)) AS phi
    FROM household_map
    WHERE drawable
) p
GROUP BY 1, 2, 3, 4
