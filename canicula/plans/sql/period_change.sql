-- Events of 2006-2010 and 2011-2015, both against each series' 90th percentile
-- of 2006-2010; runs never cross the period boundary.
WITH src AS (
    SELECT member_id, lat, lon, loaded_at, CAST(time AS DATE) AS d,
           CASE WHEN isnan(trefhtmx) OR trefhtmx >= 1e30 THEN NULL ELSE trefhtmx END AS v
    FROM tmax_daily
    WHERE time >= TIMESTAMP '2006-01-01' AND time < TIMESTAMP '2016-01-01'
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY member_id, lat, lon, d
                                               ORDER BY loaded_at DESC, v DESC NULLS LAST) AS rn FROM src)
    WHERE rn = 1 AND v IS NOT NULL
),
thr AS (SELECT member_id, lat, lon, quantile_cont(v, 0.9) AS q FROM latest WHERE year(d) <= 2010 GROUP BY ALL),
hot AS (SELECT l.*, t.q, CASE WHEN year(l.d) <= 2010 THEN 0 ELSE 1 END AS part
        FROM latest l JOIN thr t USING (member_id, lat, lon) WHERE l.v >= t.q),
isl AS (SELECT *, date_diff('day', DATE '1970-01-01', d)
                  - row_number() OVER (PARTITION BY part, member_id, lat, lon ORDER BY d) AS grp FROM hot),
runs AS (SELECT part, member_id, lat, lon, grp, count(*) AS len FROM isl GROUP BY ALL HAVING count(*) >= 3)
SELECT t.member_id, t.lat, t.lon, t.q AS quant,
       count(r.grp) FILTER (WHERE r.part = 0) AS early_events,
       coalesce(sum(r.len) FILTER (WHERE r.part = 0), 0) AS early_days,
       count(r.grp) FILTER (WHERE r.part = 1) AS late_events,
       coalesce(sum(r.len) FILTER (WHERE r.part = 1), 0) AS late_days,
       coalesce(sum(r.len) FILTER (WHERE r.part = 1), 0) - coalesce(sum(r.len) FILTER (WHERE r.part = 0), 0) AS change_days
FROM thr t LEFT JOIN runs r USING (member_id, lat, lon)
GROUP BY t.member_id, t.lat, t.lon, t.q
