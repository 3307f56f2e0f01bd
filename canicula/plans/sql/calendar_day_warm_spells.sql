-- Runs of 3 or more days at or above the 90th percentile of their own time of year.
WITH src AS (
    SELECT member_id, lat, lon, loaded_at, CAST(time AS DATE) AS d,
           CASE WHEN isnan(trefhtmx) OR trefhtmx >= 1e30 THEN NULL ELSE trefhtmx END AS v
    FROM tmax_daily
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY member_id, lat, lon, d
                                               ORDER BY loaded_at DESC, v DESC NULLS LAST) AS rn FROM src)
    WHERE rn = 1 AND v IS NOT NULL
),
days AS (
    SELECT *, date_diff('day', make_date(2001, 1, 1), make_date(2001, month(d), day(d))) AS place
    FROM latest WHERE NOT (month(d) = 2 AND day(d) = 29)
),
thr AS (
    SELECT n.member_id, n.lat, n.lon, (n.place + s.shift + 365) % 365 AS place, quantile_cont(n.v, 0.9) AS q
    FROM days n, (SELECT unnest([-2, -1, 0, 1, 2]) AS shift) s GROUP BY ALL
),
warm AS (SELECT l.*, t.q FROM days l JOIN thr t USING (member_id, lat, lon, place) WHERE l.v >= t.q),
isl AS (SELECT *, year(d) * 365 + place - row_number() OVER (PARTITION BY member_id, lat, lon ORDER BY d) AS grp FROM warm)
SELECT member_id, lat, lon, min(d) AS start_date, max(d) AS end_date, count(*) AS duration,
       avg(v) AS mean_value, avg(v - q) AS mean_excess
FROM isl GROUP BY member_id, lat, lon, grp HAVING count(*) >= 3
