-- The twenty cells of member 1 with the most events.
WITH src AS (
    SELECT member_id, lat, lon, time, loaded_at, CAST(time AS DATE) AS d,
           CASE WHEN isnan(trefhtmx) OR trefhtmx >= 1e30 THEN NULL ELSE trefhtmx END AS v
    FROM tmax_daily
    WHERE member_id = 1
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY member_id, lat, lon, d
                                               ORDER BY loaded_at DESC, v DESC NULLS LAST) AS rn FROM src)
    WHERE rn = 1 AND v IS NOT NULL
),
thr AS (SELECT member_id, lat, lon, quantile_cont(v, 0.98) AS q FROM latest GROUP BY ALL),
hot AS (SELECT l.*, t.q FROM latest l JOIN thr t USING (member_id, lat, lon) WHERE l.v >= t.q),
isl AS (SELECT *, date_diff('day', DATE '1970-01-01', d)
                  - row_number() OVER (PARTITION BY member_id, lat, lon ORDER BY d) AS grp FROM hot),
runs AS (SELECT member_id, lat, lon, grp, min(d) AS start_date, max(d) AS end_date, count(*) AS len,
                avg(v) AS mean_value, max(v) AS max_value, any_value(q) AS quant
         FROM isl GROUP BY ALL),
m AS (SELECT lat, lon, count(*) AS frequency, sum(len) AS total_duration, sum(mean_value * len) / sum(len) AS intensity
      FROM runs WHERE len >= 3 GROUP BY lat, lon)
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, total_duration DESC, lat, lon) AS INTEGER) AS rank,
       lat, lon, frequency, total_duration, intensity
FROM m ORDER BY rank LIMIT 20
