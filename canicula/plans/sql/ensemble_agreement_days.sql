-- Per cell and date: members inside an event out of members with a value.
WITH src AS (
    SELECT member_id, lat, lon, time, loaded_at, CAST(time AS DATE) AS d,
           CASE WHEN isnan(trefhtmx) OR trefhtmx >= 1e30 THEN NULL ELSE trefhtmx END AS v
    FROM tmax_daily
    WHERE TRUE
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
ev AS (SELECT i.* FROM isl i JOIN runs r USING (member_id, lat, lon, grp) WHERE r.len >= 3),
inside AS (SELECT lat, lon, d, count(*) AS members_in_event FROM ev GROUP BY ALL),
present AS (SELECT lat, lon, d, count(*) AS members_present FROM latest GROUP BY ALL)
SELECT lat, lon, d AS date, members_in_event, members_present,
       members_in_event / members_present AS share
FROM inside JOIN present USING (lat, lon, d)
