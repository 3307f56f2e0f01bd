-- Stored baseline: exact thresholds of 2006-2010 at 0.9, 0.95, 0.98, 0.99 for
-- both variables per member and cell (precipitation: wet days only).
WITH t AS (
    SELECT 'trefhtmx' AS event_kind, member_id, lat, lon, loaded_at, CAST(time AS DATE) AS d,
           CASE WHEN isnan(trefhtmx) OR trefhtmx >= 1e30 THEN NULL ELSE trefhtmx END AS v
    FROM tmax_daily WHERE time >= TIMESTAMP '2006-01-01' AND time < TIMESTAMP '2011-01-01'
    UNION ALL
    SELECT 'prect', member_id, lat, lon, loaded_at, CAST(time AS DATE),
           CASE WHEN isnan(prect) OR prect >= 1e30 THEN NULL ELSE prect END
    FROM precip_daily WHERE time >= TIMESTAMP '2006-01-01' AND time < TIMESTAMP '2011-01-01'
),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_kind, member_id, lat, lon, d
                                               ORDER BY loaded_at DESC, v DESC NULLS LAST) AS rn FROM t)
    WHERE rn = 1 AND v IS NOT NULL AND (event_kind = 'trefhtmx' OR v > 0)
),
qs AS (SELECT member_id, lat, lon, event_kind, quantile_cont(v, [0.9, 0.95, 0.98, 0.99]) AS q FROM latest GROUP BY ALL)
SELECT member_id, lat, lon, q[i] AS quant, CAST([0.9, 0.95, 0.98, 0.99][i] AS DOUBLE) AS percentile,
       event_kind, '2006-1-2010-12' AS percentile_period
FROM qs, range(1, 5) AS r(i)
