-- Event days of every member, each member and cell against its own exact
-- 98th percentile over 2006-2015, runs of at least 3 consecutive days,
-- run ids over all members ordered by member, lat, lon and start.
WITH src AS (
    SELECT member_id, lat, lon, time, loaded_at, CAST(time AS DATE) AS d,
           CASE WHEN isnan(trefhtmx) OR trefhtmx >= 1e30 THEN NULL ELSE trefhtmx END AS v
    FROM tmax_daily
    WHERE time >= TIMESTAMP '2006-01-01' AND time < TIMESTAMP '2016-01-01'
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY member_id, lat, lon, d
                                     ORDER BY loaded_at DESC, v DESC NULLS LAST) AS rn
        FROM src)
    WHERE rn = 1 AND v IS NOT NULL
),
thr AS (SELECT member_id, lat, lon, quantile_cont(v, 0.98) AS q FROM latest GROUP BY ALL),
hot AS (SELECT l.*, t.q FROM latest l JOIN thr t USING (member_id, lat, lon) WHERE l.v >= t.q),
isl AS (
    SELECT *, date_diff('day', DATE '1970-01-01', d)
              - row_number() OVER (PARTITION BY member_id, lat, lon ORDER BY d) AS grp
    FROM hot
),
runs AS (SELECT member_id, lat, lon, grp, min(d) AS start_d, count(*) AS len FROM isl GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (ORDER BY member_id, lat, lon, start_d) AS gid FROM runs),
ev AS (
    SELECT i.*, r.len, r.gid
    FROM isl i JOIN ranked r USING (member_id, lat, lon, grp)
    WHERE r.len >= 3
),
met AS (
    SELECT member_id, lat, lon, count(DISTINCT grp) AS freq, count(*) AS tot, avg(v) AS mean_v
    FROM ev GROUP BY ALL
)
SELECT ev.member_id, ev.lat, ev.lon, ev.time AS time_list, ev.v AS climate_index, ev.q AS quant,
       CAST(met.freq AS INTEGER) AS frequence, met.mean_v AS mean_climate_index,
       CAST(ev.gid AS BIGINT) AS group_id, CAST(ev.len AS INTEGER) AS single_event_dur,
       CAST(met.tot AS INTEGER) AS total_duration, 98 AS percentile, 'trefhtmx' AS event_kind
FROM ev JOIN met USING (member_id, lat, lon)
