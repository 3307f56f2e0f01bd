-- Theil-Sen slope and Mann-Kendall test of the yearly number of event days
-- (>= 3 days at or above the series' 98th percentile), per member and cell.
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
thr AS (SELECT member_id, lat, lon, quantile_cont(v, 0.98) AS q FROM latest GROUP BY ALL),
hot AS (SELECT l.* FROM latest l JOIN thr t USING (member_id, lat, lon) WHERE l.v >= t.q),
isl AS (SELECT *, date_diff('day', DATE '1970-01-01', d)
                  - row_number() OVER (PARTITION BY member_id, lat, lon ORDER BY d) AS grp FROM hot),
ev AS (SELECT member_id, lat, lon, d FROM (SELECT *, count(*) OVER (PARTITION BY member_id, lat, lon, grp) AS len FROM isl)
       WHERE len >= 3),
yearly AS (
    SELECT l.member_id, l.lat, l.lon, year(l.d) AS y, count(e.d) AS n
    FROM latest l LEFT JOIN ev e ON (l.member_id, l.lat, l.lon, l.d) = (e.member_id, e.lat, e.lon, e.d)
    GROUP BY ALL
),
size AS (SELECT member_id, lat, lon, count(*) AS years FROM yearly GROUP BY ALL HAVING count(*) > 1),
ties AS (SELECT member_id, lat, lon, sum(t * (t - 1) * (2 * t + 5)) AS tied
         FROM (SELECT member_id, lat, lon, n, count(*) AS t FROM yearly GROUP BY ALL) GROUP BY ALL),
pairs AS (
    SELECT a.member_id, a.lat, a.lon, median((b.n - a.n) / (b.y - a.y)) AS slope, CAST(sum(sign(b.n - a.n)) AS BIGINT) AS s
    FROM yearly a JOIN yearly b ON (a.member_id, a.lat, a.lon) = (b.member_id, b.lat, b.lon) AND b.y > a.y
    GROUP BY ALL
)
SELECT member_id, lat, lon, CAST(years AS INTEGER) AS years, slope, s,
       CASE WHEN s = 0 THEN 0.0
            ELSE (s - sign(s)) / sqrt((years * (years - 1) * (2 * years + 5) - tied) / 18) END AS z
FROM pairs JOIN size USING (member_id, lat, lon) JOIN ties USING (member_id, lat, lon)
