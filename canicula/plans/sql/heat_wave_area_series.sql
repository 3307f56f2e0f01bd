-- Share of the observed area in a heat wave, per member and day.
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
ev AS (SELECT member_id, lat, lon, d FROM isl QUALIFY count(*) OVER (PARTITION BY member_id, lat, lon, grp) >= 3),
cells AS (
    SELECT l.member_id, l.d, ev.d IS NOT NULL AS hit,
           sin(radians(least(l.lat + 90.0 / 383, 90))) - sin(radians(greatest(l.lat - 90.0 / 383, -90))) AS area
    FROM latest l LEFT JOIN ev USING (member_id, lat, lon, d)
)
SELECT member_id, d AS date, count(*) AS cells, count(*) FILTER (hit) AS cells_in_event,
       coalesce(sum(area) FILTER (hit), 0) / sum(area) AS area_share
FROM cells GROUP BY ALL
