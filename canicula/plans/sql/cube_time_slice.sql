-- TREFHTMX rows of the array store for time positions 500 to 1499.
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
)
SELECT member_id, time, lat, lon, value FROM cube
WHERE var_name = 'TREFHTMX' AND t_pos >= 500 AND t_pos < 1500
