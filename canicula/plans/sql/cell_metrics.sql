-- Per member and cell: events (>= 3 days at or above the 98th percentile of
-- 2006-2015), event days, mean event-day value, mean length, per-year rates.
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
runs AS (SELECT member_id, lat, lon, grp, count(*) AS len, sum(v) AS s FROM isl GROUP BY ALL HAVING count(*) >= 3)
SELECT member_id, lat, lon, count(*) AS frequency, sum(len) AS total_duration,
       sum(s) / sum(len) AS intensity, sum(len) / count(*) AS mean_event_duration,
       count(*) / 10.0 AS annual_frequency, sum(len) / 10.0 AS annual_duration
FROM runs GROUP BY member_id, lat, lon
