-- Daily fields of the array store on 2.5-degree boxes, weighted by shared area.
WITH ax AS (SELECT axis, position, value FROM cube_axes),
el AS (
    SELECT c.var_name, c.chunk_m AS m_pos, c.chunk_t * 512 + (u.k - 1) // 64 AS t_pos,
           c.chunk_y * 8 + ((u.k - 1) // 8) % 8 AS y_pos, c.chunk_x * 8 + (u.k - 1) % 8 AS x_pos,
           c."values"[u.k] AS value
    FROM cube_chunks c, LATERAL (SELECT unnest(range(1, len(c."values") + 1)) AS k) u
),
cube AS (
    SELECT el.var_name, CAST(m.value AS INTEGER) AS member_id,
           make_timestamp(2006 + CAST(floor(t.value) AS INTEGER) // 365, 1, 1, 0, 0, 0)
             + to_days(CAST(floor(t.value) AS INTEGER) % 365
                       + CASE WHEN CAST(floor(t.value) AS INTEGER) % 365 >= 59
                                   AND ((2006 + CAST(floor(t.value) AS INTEGER) // 365) % 4 = 0
                                        AND ((2006 + CAST(floor(t.value) AS INTEGER) // 365) % 100 <> 0
                                             OR (2006 + CAST(floor(t.value) AS INTEGER) // 365) % 400 = 0))
                              THEN 1 ELSE 0 END) AS time,
           y.value AS lat, x.value AS lon, el.value, el.t_pos
    FROM el
    JOIN ax m ON m.axis = 'member_id' AND m.position = el.m_pos
    JOIN ax t ON t.axis = 'time' AND t.position = el.t_pos
    JOIN ax y ON y.axis = 'lat' AND y.position = el.y_pos
    JOIN ax x ON x.axis = 'lon' AND x.position = el.x_pos
    WHERE el.value IS NOT NULL AND NOT isnan(el.value) AND el.value <> 9.969209968386869e36
),
lat_parts AS (
    SELECT lat, box_lat, sin(radians(hi)) - sin(radians(lo)) AS height
    FROM (SELECT a.value AS lat, -90 + 2.5 * b.k AS box_lat, greatest(a.value - 90 / 383, -90 + 2.5 * b.k, -90) AS lo,
                 least(a.value + 90 / 383, -87.5 + 2.5 * b.k, 90) AS hi
          FROM ax a, range(0, 72) b(k) WHERE a.axis = 'lat')
    WHERE hi - lo > 1e-9
),
lon_parts AS (
    SELECT lon, CASE WHEN edge < 0 THEN edge + 360 WHEN edge >= 360 THEN edge - 360 ELSE edge END AS box_lon, radians(hi - lo) AS width
    FROM (SELECT a.value AS lon, 2.5 * b.k AS edge, greatest(a.value - 0.3125, 2.5 * b.k) AS lo, least(a.value + 0.3125, 2.5 * b.k + 2.5) AS hi
          FROM ax a, range(-1, 145) b(k) WHERE a.axis = 'lon')
    WHERE hi - lo > 1e-9
)
SELECT var_name, member_id, time, CAST(box_lat AS DOUBLE) AS box_lat, CAST(box_lon AS DOUBLE) AS box_lon,
       sum(value * height * width) / sum(height * width) AS mean_value,
       sum(height * width) / ((sin(radians(box_lat + 2.5)) - sin(radians(box_lat))) * radians(2.5)) AS coverage
FROM cube JOIN lat_parts USING (lat) JOIN lon_parts USING (lon)
GROUP BY var_name, member_id, time, box_lat, box_lon
