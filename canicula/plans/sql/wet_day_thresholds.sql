-- Precipitation 90th percentiles of wet days only and of all days per series.
WITH src AS (
    SELECT member_id, lat, lon, loaded_at, CAST(time AS DATE) AS d,
           CASE WHEN isnan(prect) OR prect >= 1e30 THEN NULL ELSE prect END AS v
    FROM precip_daily
),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY member_id, lat, lon, d
                                               ORDER BY loaded_at DESC, v DESC NULLS LAST) AS rn FROM src)
    WHERE rn = 1 AND v IS NOT NULL
)
SELECT member_id, lat, lon,
       quantile_cont(v, 0.9) FILTER (WHERE v > 0) AS wet_quant,
       quantile_cont(v, 0.9) AS all_quant,
       count(*) FILTER (WHERE v > 0) AS wet_days, count(*) AS days
FROM latest GROUP BY member_id, lat, lon
