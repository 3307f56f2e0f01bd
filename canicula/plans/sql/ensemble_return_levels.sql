-- Percentiles of each cell's pooled yearly maxima, for 10 and 50 years.
WITH src AS (
    SELECT 'trefhtmx' AS event_kind, member_id, lat, lon, loaded_at, CAST(time AS DATE) AS d, trefhtmx AS raw FROM tmax_daily
    UNION ALL
    SELECT 'prect', member_id, lat, lon, loaded_at, CAST(time AS DATE), prect FROM precip_daily
),
cleaned AS (SELECT *, CASE WHEN isnan(raw) OR raw >= 1e30 THEN NULL ELSE raw END AS v FROM src),
latest AS (SELECT * FROM cleaned QUALIFY row_number() OVER (PARTITION BY event_kind, member_id, lat, lon, d
                                                            ORDER BY loaded_at DESC, v DESC NULLS LAST) = 1),
yearly AS (SELECT event_kind, member_id, lat, lon, year(d) AS y, max(v) AS m FROM latest
           WHERE v IS NOT NULL AND (event_kind = 'trefhtmx' OR v > 0) GROUP BY ALL)
SELECT event_kind, lat, lon, t AS return_period, count(DISTINCT member_id) AS members, count(*) AS maxima,
       CASE WHEN t = 10 THEN quantile_cont(m, 0.9) ELSE quantile_cont(m, 0.98) END AS level
FROM yearly, (SELECT unnest([10, 50]) AS t) GROUP BY event_kind, lat, lon, t
