-- Event days (>= 3 days at or above the series' 90th percentile) that differ
-- between the rows loaded before June 2024 and all rows.
WITH src AS (
    SELECT version, member_id, lat, lon, loaded_at, CAST(time AS DATE) AS d,
           CASE WHEN isnan(trefhtmx) OR trefhtmx >= 1e30 THEN NULL ELSE trefhtmx END AS v
    FROM tmax_daily, (VALUES ('old'), ('new')) AS versions(version)
    WHERE version = 'new' OR loaded_at < TIMESTAMP '2024-06-01'
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY version, member_id, lat, lon, d
                                               ORDER BY loaded_at DESC, v DESC NULLS LAST) AS rn FROM src)
    WHERE rn = 1 AND v IS NOT NULL
),
thr AS (SELECT version, member_id, lat, lon, quantile_cont(v, 0.9) AS q FROM latest GROUP BY ALL),
hot AS (SELECT l.* FROM latest l JOIN thr t USING (version, member_id, lat, lon) WHERE l.v >= t.q),
isl AS (SELECT *, date_diff('day', DATE '1970-01-01', d)
                  - row_number() OVER (PARTITION BY version, member_id, lat, lon ORDER BY d) AS grp FROM hot),
ev AS (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY version, member_id, lat, lon, grp) AS len FROM isl) WHERE len >= 3),
both_versions AS (
    SELECT member_id, lat, lon, d, o.v AS old_value, n.v AS new_value
    FROM (SELECT * FROM ev WHERE version = 'old') o
    FULL JOIN (SELECT * FROM ev WHERE version = 'new') n USING (member_id, lat, lon, d)
)
SELECT b.member_id, b.lat, b.lon, b.d AS date,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old_value, new_value, o.q AS old_quant, n.q AS new_quant
FROM both_versions b
LEFT JOIN thr o ON o.version = 'old' AND (o.member_id, o.lat, o.lon) = (b.member_id, b.lat, b.lon)
LEFT JOIN thr n ON n.version = 'new' AND (n.member_id, n.lat, n.lon) = (b.member_id, b.lat, b.lon)
WHERE old_value IS DISTINCT FROM new_value
