-- Long rows (cell, time, member, value) of the distinct rows of the wide
-- extract, values neither NULL nor NaN, time text parsed and kept.
WITH rows AS (SELECT DISTINCT * FROM tmax_wide),
long AS (UNPIVOT rows ON COLUMNS('^m[0-9]+$') INTO NAME model VALUE v)
SELECT lat, lon, try_strptime(time, '%Y-%m-%d %H:%M:%S') AS time, time AS time_text,
       CAST(substr(model, 2) AS INTEGER) AS member_id, v AS trefhtmx
FROM long WHERE v IS NOT NULL AND NOT isnan(v)
