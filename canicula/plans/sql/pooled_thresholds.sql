-- Exact percentiles of all temperatures, and of all precipitation above zero.
WITH src AS (
    SELECT 'trefhtmx' AS event_kind, member_id, lat, lon, loaded_at, CAST(time AS DATE) AS d,
           CASE WHEN isnan(trefhtmx) OR trefhtmx >= 1e30 THEN NULL ELSE trefhtmx END AS v FROM tmax_daily
    UNION ALL
    SELECT 'prect', member_id, lat, lon, loaded_at, CAST(time AS DATE),
           CASE WHEN isnan(prect) OR prect >= 1e30 THEN NULL ELSE prect END FROM precip_daily
),
latest AS (SELECT * FROM src QUALIFY row_number() OVER (PARTITION BY event_kind, member_id, lat, lon, d
                                                        ORDER BY loaded_at DESC, v DESC NULLS LAST) = 1),
pool AS (SELECT event_kind, v FROM latest WHERE v IS NOT NULL AND (event_kind = 'trefhtmx' OR v > 0))
SELECT event_kind, CAST(p AS DOUBLE) AS percentile, n, q AS quant
FROM (SELECT event_kind, count(*) AS n, unnest([0.9, 0.95, 0.98, 0.99]) AS p,
             unnest(quantile_cont(v, [0.9, 0.95, 0.98, 0.99])) AS q FROM pool GROUP BY event_kind)
