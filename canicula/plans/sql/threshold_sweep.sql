-- Member 1 against absolute thresholds 300 K and 305 K, each an independent run.
WITH src_trefhtmx AS (
    SELECT member_id, lat, lon, time, loaded_at, CAST(time AS DATE) AS d,
           CASE WHEN isnan(trefhtmx) OR trefhtmx >= 1e30 THEN NULL ELSE trefhtmx END AS v
    FROM tmax_daily
    WHERE member_id = 1
),
latest_trefhtmx AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY member_id, lat, lon, d
                                     ORDER BY loaded_at DESC, v DESC NULLS LAST) AS rn
        FROM src_trefhtmx)
    WHERE rn = 1 AND v IS NOT NULL
),
thr AS (SELECT unnest([300.0, 305.0]) AS q),
hot AS (SELECT l.*, thr.q FROM latest_trefhtmx l JOIN thr ON l.v >= thr.q),
isl AS (
    SELECT *, date_diff('day', DATE '1970-01-01', d) AS dn,
           date_diff('day', DATE '1970-01-01', d) - row_number() OVER (PARTITION BY q, member_id, lat, lon ORDER BY d) AS grp
    FROM hot
),
runs AS (SELECT q, member_id, lat, lon, grp, min(d) AS start_d, count(*) AS len FROM isl GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY q ORDER BY lat, lon, start_d) AS gid FROM runs),
ev AS (
    SELECT i.*, r.len, r.gid
    FROM isl i JOIN ranked r USING (q, member_id, lat, lon, grp)
    WHERE r.len >= 3
),
met AS (SELECT q, member_id, lat, lon, count(DISTINCT grp) AS freq, count(*) AS tot, avg(v) AS mean_v FROM ev GROUP BY ALL)
SELECT ev.lat, ev.lon, ev.time AS time_list, ev.v AS climate_index, ev.q AS quant,
       CAST(met.freq AS INTEGER) AS frequence, met.mean_v AS mean_climate_index,
       CAST(ev.gid AS BIGINT) AS group_id, CAST(ev.len AS INTEGER) AS single_event_dur,
       CAST(met.tot AS INTEGER) AS total_duration,
       'trefhtmx' AS event_kind, ev.member_id
FROM ev JOIN met USING (q, member_id, lat, lon)
