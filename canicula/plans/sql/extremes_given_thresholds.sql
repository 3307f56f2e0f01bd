-- Heat waves of the daily ensemble mean against ensemble-wide archived
-- thresholds (2006-2015, 0.98); cells without exactly one usable row get none.
WITH src AS (
    SELECT member_id, lat, lon, loaded_at, CAST(time AS DATE) AS d,
           CASE WHEN isnan(trefhtmx) OR trefhtmx >= 1e30 THEN NULL ELSE trefhtmx END AS v
    FROM tmax_daily
),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY member_id, lat, lon, d
                                               ORDER BY loaded_at DESC, v DESC NULLS LAST) AS rn FROM src)
    WHERE rn = 1
),
daily AS (SELECT lat, lon, d, avg(v) AS m FROM latest GROUP BY ALL HAVING count(v) > 0),
base AS (
    SELECT lat, lon, max(quant) AS q FROM threshold_archive
    WHERE member_id IS NULL AND event_kind = 'trefhtmx' AND percentile_period = '2006-1-2015-12'
      AND round(percentile, 2) = 0.98
    GROUP BY lat, lon HAVING count(*) = 1 AND count(quant) = 1
),
hot AS (SELECT x.*, b.q FROM daily x JOIN base b USING (lat, lon) WHERE x.m >= b.q),
isl AS (SELECT *, date_diff('day', DATE '1970-01-01', d) - row_number() OVER (PARTITION BY lat, lon ORDER BY d) AS grp FROM hot),
runs AS (SELECT lat, lon, grp, min(d) AS s, count(*) AS len FROM isl GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (ORDER BY lat, lon, s) AS gid FROM runs)
SELECT i.lat, i.lon, CAST(i.d AS TIMESTAMP) AS time, i.m AS mean, i.q AS quant,
       CAST(r.len AS INTEGER) AS duration, CAST(r.gid AS BIGINT) AS group_id
FROM isl i JOIN ranked r USING (lat, lon, grp) WHERE r.len >= 3
