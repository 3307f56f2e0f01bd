-- Yearly precipitation per member and cell: total, wettest day and five days, longest spells.
WITH latest AS (
    SELECT member_id, lat, lon, CAST(time AS DATE) AS d,
           CASE WHEN isnan(prect) OR prect >= 1e30 THEN NULL ELSE prect END AS v
    FROM precip_daily QUALIFY row_number() OVER (PARTITION BY member_id, lat, lon, CAST(time AS DATE)
                                                 ORDER BY loaded_at DESC, CASE WHEN isnan(prect) OR prect >= 1e30 THEN NULL ELSE prect END DESC NULLS LAST) = 1
),
days AS (SELECT member_id, lat, lon, year(d) AS y, d, v > 0 AS wet, CASE WHEN v > 0 THEN v * 86400000 ELSE 0 END AS mm FROM latest WHERE v IS NOT NULL),
five AS (
    SELECT a.member_id, a.lat, a.lon, a.y, a.d, sum(b.mm) AS mm FROM days a
    JOIN days b ON a.member_id = b.member_id AND a.lat = b.lat AND a.lon = b.lon AND a.y = b.y AND b.d BETWEEN a.d AND a.d + 4
    GROUP BY ALL HAVING count(*) = 5
),
spells AS (
    SELECT member_id, lat, lon, y, wet, count(*) AS n
    FROM (SELECT *, date_diff('day', DATE '1970-01-01', d) - row_number() OVER (PARTITION BY member_id, lat, lon, y, wet ORDER BY d) AS g FROM days)
    GROUP BY member_id, lat, lon, y, wet, g
),
longest AS (SELECT member_id, lat, lon, y, coalesce(max(n) FILTER (wet), 0) AS longest_wet, coalesce(max(n) FILTER (NOT wet), 0) AS longest_dry FROM spells GROUP BY ALL),
totals AS (SELECT member_id, lat, lon, y, count(*) AS days, count(*) FILTER (wet) AS wet_days, sum(mm) AS total, max(mm) AS max_1day FROM days GROUP BY ALL),
most AS (SELECT member_id, lat, lon, y, max(mm) AS max_5day FROM five GROUP BY ALL)
SELECT member_id, lat, lon, y AS year, days, wet_days, total, max_1day, max_5day, longest_wet, longest_dry
FROM totals JOIN longest USING (member_id, lat, lon, y) LEFT JOIN most USING (member_id, lat, lon, y)
