-- Heat-wave metrics of 2006-2015 as chunks of 8 by 8 grid positions; 9.969209968386869e36 fills cells without one.
WITH src AS (
    SELECT member_id, lat, lon, loaded_at, CAST(time AS DATE) AS d,
           CASE WHEN isnan(trefhtmx) OR trefhtmx >= 1e30 THEN NULL ELSE trefhtmx END AS v
    FROM tmax_daily
    WHERE time >= TIMESTAMP '2006-01-01' AND time < TIMESTAMP '2016-01-01'
),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY member_id, lat, lon, d
                                               ORDER BY loaded_at DESC, v DESC NULLS LAST) AS rn FROM src)
    WHERE rn = 1 AND v IS NOT NULL
),
thr AS (SELECT member_id, lat, lon, quantile_cont(v, 0.98) AS q FROM latest GROUP BY ALL),
hot AS (SELECT l.* FROM latest l JOIN thr t USING (member_id, lat, lon) WHERE l.v >= t.q),
isl AS (SELECT *, date_diff('day', DATE '1970-01-01', d)
                  - row_number() OVER (PARTITION BY member_id, lat, lon ORDER BY d) AS grp FROM hot),
runs AS (SELECT member_id, lat, lon, grp, count(*) AS len, sum(v) AS s FROM isl GROUP BY ALL HAVING count(*) >= 3),
metrics AS (SELECT member_id, lat, lon, count(*) AS frequency, sum(len) AS total_duration, sum(s) / sum(len) AS intensity
            FROM runs GROUP BY member_id, lat, lon),
placed AS (
    SELECT n.var_name, m.position AS chunk_m, y.position AS y, x.position AS x,
           CASE n.var_name WHEN 'frequency' THEN frequency WHEN 'total_duration' THEN total_duration ELSE intensity END AS value
    FROM metrics, (VALUES ('frequency'), ('total_duration'), ('intensity')) AS n(var_name), cube_axes m, cube_axes y, cube_axes x
    WHERE m.axis = 'member_id' AND m.value = member_id AND y.axis = 'lat' AND y.value = lat AND x.axis = 'lon' AND x.value = lon
),
chunks AS (SELECT DISTINCT var_name, chunk_m, y // 8 AS chunk_y, x // 8 AS chunk_x FROM placed)
SELECT c.var_name, CAST(c.chunk_m AS INTEGER) AS chunk_m, CAST(c.chunk_y AS INTEGER) AS chunk_y, CAST(c.chunk_x AS INTEGER) AS chunk_x,
       list(coalesce(p.value, 9.969209968386869e36) ORDER BY k) AS "values"
FROM chunks c CROSS JOIN range(0, 64) r(k)
LEFT JOIN placed p ON p.var_name = c.var_name AND p.chunk_m = c.chunk_m AND p.y = 8 * c.chunk_y + k // 8 AND p.x = 8 * c.chunk_x + k % 8
GROUP BY c.var_name, c.chunk_m, c.chunk_y, c.chunk_x
