-- Daily mean per cell over the members present (latest row per member and
-- date), with the number of members holding a value.
WITH src AS (
    SELECT member_id, lat, lon, loaded_at, CAST(time AS DATE) AS d,
           CASE WHEN isnan(trefhtmx) OR trefhtmx >= 1e30 THEN NULL ELSE trefhtmx END AS v
    FROM tmax_daily
),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY member_id, lat, lon, d
                                               ORDER BY loaded_at DESC, v DESC NULLS LAST) AS rn FROM src)
    WHERE rn = 1
)
SELECT lat, lon, CAST(d AS TIMESTAMP) AS time, avg(v) AS mean, count(v) AS n_members
FROM latest GROUP BY lat, lon, d
