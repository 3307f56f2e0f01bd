-- Archived thresholds on the observed cell they mean, one row per key.
WITH cells AS (SELECT DISTINCT lat, lon FROM tmax_daily),
points AS (SELECT DISTINCT lat, lon FROM threshold_archive),
near AS (
    SELECT p.lat AS old_lat, p.lon AS old_lon, c.lat, c.lon FROM points p JOIN cells c
    ON abs(p.lat - c.lat) <= 0.001 AND abs(p.lon - c.lon) <= 0.001
    QUALIFY row_number() OVER (PARTITION BY p.lat, p.lon ORDER BY abs(p.lat - c.lat) + abs(p.lon - c.lon), c.lat, c.lon) = 1
),
moved AS (
    SELECT DISTINCT a.member_id, n.lat, n.lon, a.quant, round(a.percentile, 2) AS percentile, a.event_kind, a.percentile_period
    FROM threshold_archive a JOIN near n ON a.lat = n.old_lat AND a.lon = n.old_lon
    WHERE a.quant IS NOT NULL AND NOT isnan(a.quant)
)
SELECT * FROM moved
QUALIFY count(*) OVER (PARTITION BY member_id, lat, lon, percentile, event_kind, percentile_period) = 1
