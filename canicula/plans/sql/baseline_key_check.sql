-- Archived threshold keys that a baseline comparison cannot use, one row per
-- key and problem: repeated, null_quant, no_cell.
WITH keys AS (
    SELECT member_id, lat, lon, round(percentile, 2) AS percentile, event_kind, percentile_period,
           count(*) AS rows, bool_or(quant IS NULL) AS has_null
    FROM threshold_archive GROUP BY ALL
),
cells AS (SELECT DISTINCT lat, lon FROM tmax_daily),
checked AS (SELECT k.*, c.lat IS NOT NULL AS observed FROM keys k LEFT JOIN cells c USING (lat, lon))
SELECT member_id, lat, lon, percentile, event_kind, percentile_period, 'repeated' AS problem, rows FROM checked WHERE rows >= 2
UNION ALL
SELECT member_id, lat, lon, percentile, event_kind, percentile_period, 'null_quant', rows FROM checked WHERE has_null
UNION ALL
SELECT member_id, lat, lon, percentile, event_kind, percentile_period, 'no_cell', rows FROM checked WHERE NOT observed
