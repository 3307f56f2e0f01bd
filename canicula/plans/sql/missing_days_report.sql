-- Per series: expected model days (2006-2015 without 29 February) present,
-- missing, NULL, the longest run of absent expected days, and extra rows.
WITH src AS (
    SELECT member_id, lat, lon, loaded_at, CAST(time AS DATE) AS d,
           CASE WHEN isnan(trefhtmx) OR trefhtmx >= 1e30 THEN NULL ELSE trefhtmx END AS v
    FROM tmax_daily
),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY member_id, lat, lon, d
                                               ORDER BY loaded_at DESC, v DESC NULLS LAST) AS rn FROM src)
    WHERE rn = 1
),
tagged AS (
    SELECT *, CASE WHEN year(d) BETWEEN 2006 AND 2015 AND NOT (month(d) = 2 AND day(d) = 29)
                   THEN (year(d) - 2006) * 365
                        + [0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334][month(d)] + day(d) - 1
              END AS idx
    FROM latest
),
present AS (
    SELECT member_id, lat, lon, idx,
           idx - coalesce(lag(idx) OVER (PARTITION BY member_id, lat, lon ORDER BY idx), -1) - 1 AS gap
    FROM tagged WHERE idx IS NOT NULL
),
gaps AS (SELECT member_id, lat, lon, count(*) AS present_days, greatest(max(gap), 3649 - max(idx)) AS longest
         FROM present GROUP BY ALL)
SELECT t.member_id, t.lat, t.lon, coalesce(any_value(g.present_days), 0) AS present_days,
       3650 - coalesce(any_value(g.present_days), 0) AS missing_days,
       count(*) FILTER (WHERE t.v IS NULL) AS null_days,
       CAST(coalesce(any_value(g.longest), 3650) AS INTEGER) AS longest_gap,
       count(*) FILTER (WHERE t.idx IS NULL) AS extra_days
FROM tagged t LEFT JOIN gaps g USING (member_id, lat, lon)
GROUP BY t.member_id, t.lat, t.lon
