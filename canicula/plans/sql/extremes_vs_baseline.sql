-- Member 1 in 2006-2015 against archived 1976-2005 thresholds at 0.98; unusable baseline cells get no events.
WITH src_trefhtmx AS (
    SELECT member_id, lat, lon, time, loaded_at, CAST(time AS DATE) AS d,
           CASE WHEN isnan(trefhtmx) OR trefhtmx >= 1e30 THEN NULL ELSE trefhtmx END AS v
    FROM tmax_daily
    WHERE member_id = 1 AND time >= TIMESTAMP '2006-01-01' AND time < TIMESTAMP '2016-01-01'
),
latest_trefhtmx AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY member_id, lat, lon, d
                                     ORDER BY loaded_at DESC, v DESC NULLS LAST) AS rn
        FROM src_trefhtmx)
    WHERE rn = 1 AND v IS NOT NULL
),
base AS (
    SELECT lat, lon, max(quant) AS q
    FROM threshold_archive
    WHERE member_id = 1 AND event_kind = 'trefhtmx' AND percentile_period = '1976-1-2005-12'
      AND round(percentile, 2) = 0.98
    GROUP BY lat, lon
    HAVING count(*) = 1 AND count(quant) = 1
),
hot AS (SELECT l.*, b.q FROM latest_trefhtmx l JOIN base b USING (lat, lon) WHERE l.v >= b.q),
isl AS (
    SELECT *, date_diff('day', DATE '1970-01-01', d) AS dn,
           date_diff('day', DATE '1970-01-01', d) - row_number() OVER (PARTITION BY member_id, lat, lon ORDER BY d) AS grp
    FROM hot
),
runs AS (SELECT member_id, lat, lon, grp, min(d) AS start_d, count(*) AS len FROM isl GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (ORDER BY member_id, lat, lon, start_d) AS gid FROM runs),
ev AS (
    SELECT i.*, r.len, r.gid
    FROM isl i JOIN ranked r USING (member_id, lat, lon, grp)
    WHERE r.len >= 3
),
met AS (SELECT member_id, lat, lon, count(DISTINCT grp) AS freq, count(*) AS tot, avg(v) AS mean_v FROM ev GROUP BY ALL)
SELECT ev.member_id, ev.lat, ev.lon, ev.time AS time_list, ev.v AS climate_index, ev.q AS quant,
       CAST(met.freq AS INTEGER) AS frequence, met.mean_v AS mean_climate_index,
       CAST(ev.gid AS BIGINT) AS group_id, CAST(ev.len AS INTEGER) AS single_event_dur,
       CAST(met.tot AS INTEGER) AS total_duration,
       0.98 AS percentile, '1976-1-2005-12' AS percentile_period, 'trefhtmx' AS event_kind
FROM ev JOIN met USING (member_id, lat, lon)
