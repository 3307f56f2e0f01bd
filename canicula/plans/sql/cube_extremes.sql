-- Heat-wave days of every member and cell of the array store against its own 98th percentile.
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
latest_trefhtmx AS (SELECT member_id, lat, lon, time, CAST(time AS DATE) AS d, value AS v FROM cube WHERE var_name = 'TREFHTMX'),
thr AS (SELECT member_id, lat, lon, quantile_cont(v, 0.98) AS q FROM latest_trefhtmx GROUP BY ALL),
hot AS (SELECT l.*, t.q FROM latest_trefhtmx l JOIN thr t USING (member_id, lat, lon) WHERE l.v >= t.q),
isl AS (
    SELECT *, date_diff('day', DATE '1970-01-01', d) AS dn,
           date_diff('day', DATE '1970-01-01', d) - row_number() OVER (PARTITION BY member_id, lat, lon ORDER BY d) AS grp
    FROM hot
),
runs AS (SELECT member_id, lat, lon, grp, min(d) AS start_d, count(*) AS len FROM isl GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (ORDER BY member_id, lat, lon, start_d) AS gid FROM runs),
ev AS (
    SELECT i.*, r.len, r.gid
    FROM isl i JOIN ranked r USING (member_id, lat, lon, grp)
    WHERE r.len >= 3
),
met AS (SELECT member_id, lat, lon, count(DISTINCT grp) AS freq, count(*) AS tot, avg(v) AS mean_v FROM ev GROUP BY ALL)
SELECT ev.member_id, ev.lat, ev.lon, ev.time AS time_list, ev.v AS climate_index, ev.q AS quant,
       CAST(met.freq AS INTEGER) AS frequence, met.mean_v AS mean_climate_index,
       CAST(ev.gid AS BIGINT) AS group_id, CAST(ev.len AS INTEGER) AS single_event_dur,
       CAST(met.tot AS INTEGER) AS total_duration
FROM ev JOIN met USING (member_id, lat, lon)
