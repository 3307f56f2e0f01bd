-- Clean precip_daily: valid keys only, NaN and fill values as NULL, one row per
-- member, cell and time (latest load; tie larger value, NULL lowest).
WITH ok AS (
    SELECT member_id, lat, lon, time, loaded_at,
           CASE WHEN isnan(prect) OR prect >= 1e30 THEN NULL ELSE prect END AS prect
    FROM precip_daily
    WHERE member_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND time IS NOT NULL
      AND lat BETWEEN -90 AND 90 AND lon >= 0 AND lon < 360
      AND CAST(time AS DATE) BETWEEN DATE '2006-01-01' AND DATE '2015-12-31'
)
SELECT member_id, lat, lon, time, prect, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id, lat, lon, time
                                 ORDER BY loaded_at DESC, prect DESC NULLS LAST) AS rn FROM ok)
WHERE rn = 1
