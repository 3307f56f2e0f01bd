-- Per cell, the spread of the members' own exact 98th percentiles of
-- de-duplicated, non-NULL temperatures in 2006-2015.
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
per_series AS (
    SELECT member_id, lat, lon, quantile_cont(v, 0.98) AS quant
    FROM latest GROUP BY member_id, lat, lon
)
SELECT lat, lon, count(*) AS members, min(quant) AS min_quant, max(quant) AS max_quant,
       max(quant) - min(quant) AS quant_range, avg(quant) AS mean_quant, stddev_pop(quant) AS std_quant,
       first(member_id ORDER BY quant ASC, member_id ASC) AS coolest_member,
       first(member_id ORDER BY quant DESC, member_id ASC) AS warmest_member
FROM per_series GROUP BY lat, lon
