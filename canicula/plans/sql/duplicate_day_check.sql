-- Member, cell and calendar date combinations with two or more raw rows.
SELECT member_id, lat, lon, CAST(time AS DATE) AS date, count(*) AS rows,
       count(DISTINCT (time, trefhtmx, loaded_at)) AS distinct_rows,
       count(DISTINCT trefhtmx) + max(CASE WHEN trefhtmx IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM tmax_daily
GROUP BY member_id, lat, lon, CAST(time AS DATE)
HAVING count(*) >= 2
