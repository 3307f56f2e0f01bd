-- Event days of the wide extract's ensemble mean with per-year frequency and
-- duration (n_years = 10) and the cell's intensity.
WITH rows AS (SELECT DISTINCT * FROM tmax_wide),
numbered AS (SELECT row_number() OVER () AS rid, * FROM rows),
long AS (UNPIVOT numbered ON COLUMNS('^m[0-9]+$') INTO NAME model VALUE v),
rm AS (SELECT rid, avg(v) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)) AS mean FROM long GROUP BY rid),
r AS (SELECT n.lat, n.lon, try_strptime(n.time, '%Y-%m-%d %H:%M:%S') AS ts, rm.mean
      FROM numbered n JOIN rm USING (rid)),
thr AS (SELECT lat, lon, quantile_cont(mean, 0.98) AS q FROM r GROUP BY lat, lon),
days AS (SELECT lat, lon, CAST(ts AS DATE) AS d, avg(mean) AS m FROM r WHERE ts IS NOT NULL GROUP BY ALL),
hot AS (SELECT x.*, t.q FROM days x JOIN thr t USING (lat, lon) WHERE x.m >= t.q),
isl AS (SELECT *, date_diff('day', DATE '1970-01-01', d) - row_number() OVER (PARTITION BY lat, lon ORDER BY d) AS grp FROM hot),
runs AS (SELECT lat, lon, grp, count(*) AS len FROM isl GROUP BY ALL HAVING count(*) >= 3),
ev AS (SELECT i.*, r.len FROM isl i JOIN runs r USING (lat, lon, grp)),
met AS (SELECT lat, lon, count(DISTINCT grp) AS f, count(*) AS tot, avg(m) AS inten FROM ev GROUP BY ALL)
SELECT ev.lat, ev.lon, CAST(ev.d AS TIMESTAMP) AS datetime, ev.m AS trefhtmx, ev.q AS quant,
       met.f / 10.0 AS frequency, met.tot / 10.0 AS total_dur, CAST(ev.len AS INTEGER) AS single_dur,
       met.inten AS intensity
FROM ev JOIN met USING (lat, lon)
