-- Per member: raw rows, exact repeats, keys, corrected keys, NULL, NaN and
-- fill values, cells, time span and latest load.
WITH per_key AS (
    SELECT member_id, lat, lon, time, count(*) AS rows,
           count(DISTINCT (trefhtmx, loaded_at)) AS distinct_rows
    FROM tmax_daily GROUP BY ALL
)
SELECT k.member_id, sum(k.rows) AS rows, sum(k.rows) - sum(k.distinct_rows) AS repeated_rows,
       count(*) AS keys, count(*) FILTER (WHERE k.distinct_rows >= 2) AS corrected_keys,
       any_value(s.null_values) AS null_values, any_value(s.nan_values) AS nan_values,
       any_value(s.fill_values) AS fill_values, count(DISTINCT (k.lat, k.lon)) AS cells,
       any_value(s.first_time) AS first_time, any_value(s.last_time) AS last_time,
       any_value(s.last_loaded) AS last_loaded
FROM per_key k JOIN (
    SELECT member_id, count(*) FILTER (WHERE trefhtmx IS NULL) AS null_values,
           count(*) FILTER (WHERE isnan(trefhtmx)) AS nan_values,
           count(*) FILTER (WHERE trefhtmx >= 1e30 AND NOT isnan(trefhtmx)) AS fill_values,
           min(time) AS first_time, max(time) AS last_time, max(loaded_at) AS last_loaded
    FROM tmax_daily GROUP BY member_id) s USING (member_id)
GROUP BY k.member_id
