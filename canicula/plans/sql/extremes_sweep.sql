-- Every member x probability (0.9, 0.95, 0.98) x variable over 2006-2015; run ids restart per combination.
WITH src_trefhtmx AS (
    SELECT 'trefhtmx' AS event_kind, member_id, lat, lon, time, loaded_at, CAST(time AS DATE) AS d,
           CASE WHEN isnan(trefhtmx) OR trefhtmx >= 1e30 THEN NULL ELSE trefhtmx END AS v
    FROM tmax_daily
    WHERE time >= TIMESTAMP '2006-01-01' AND time < TIMESTAMP '2016-01-01'
),
latest_trefhtmx AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY member_id, lat, lon, d
                                     ORDER BY loaded_at DESC, v DESC NULLS LAST) AS rn
        FROM src_trefhtmx)
    WHERE rn = 1 AND v IS NOT NULL
),
src_prect AS (
    SELECT 'prect' AS event_kind, member_id, lat, lon, time, loaded_at, CAST(time AS DATE) AS d,
           CASE WHEN isnan(prect) OR prect >= 1e30 THEN NULL ELSE prect END AS v
    FROM precip_daily
    WHERE time >= TIMESTAMP '2006-01-01' AND time < TIMESTAMP '2016-01-01'
),
latest_prect AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY member_id, lat, lon, d
                                     ORDER BY loaded_at DESC, v DESC NULLS LAST) AS rn
        FROM src_prect)
    WHERE rn = 1 AND v > 0
),
latest_all AS (SELECT * FROM latest_trefhtmx UNION ALL SELECT * FROM latest_prect),
qs AS (SELECT event_kind, member_id, lat, lon, quantile_cont(v, [0.9, 0.95, 0.98]) AS ql
       FROM latest_all GROUP BY ALL),
thr AS (SELECT event_kind, member_id, lat, lon, [0.9, 0.95, 0.98][i] AS p, ql[i] AS q
        FROM qs, range(1, 4) AS r(i)),
hot AS (SELECT l.*, t.p, t.q FROM latest_all l JOIN thr t USING (event_kind, member_id, lat, lon) WHERE l.v >= t.q),
isl AS (
    SELECT *, date_diff('day', DATE '1970-01-01', d) AS dn,
           date_diff('day', DATE '1970-01-01', d) - row_number() OVER (PARTITION BY event_kind, p, member_id, lat, lon ORDER BY d) AS grp
    FROM hot
),
runs AS (SELECT event_kind, p, member_id, lat, lon, grp, min(d) AS start_d, count(*) AS len FROM isl GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY event_kind, p, member_id ORDER BY lat, lon, start_d) AS gid FROM runs),
ev AS (
    SELECT i.*, r.len, r.gid
    FROM isl i JOIN ranked r USING (event_kind, p, member_id, lat, lon, grp)
    WHERE r.len >= 3
),
met AS (SELECT event_kind, p, member_id, lat, lon, count(DISTINCT grp) AS freq, count(*) AS tot, avg(v) AS mean_v FROM ev GROUP BY ALL)
SELECT ev.lat, ev.lon, ev.time AS time_list, ev.v AS climate_index, ev.q AS quant,
       CAST(met.freq AS INTEGER) AS frequence, met.mean_v AS mean_climate_index,
       CAST(ev.gid AS BIGINT) AS group_id, CAST(ev.len AS INTEGER) AS single_event_dur,
       CAST(met.tot AS INTEGER) AS total_duration,
       CAST(round(ev.p * 100) AS INTEGER) AS percentile, ev.event_kind, ev.member_id
FROM ev JOIN met USING (event_kind, p, member_id, lat, lon)
