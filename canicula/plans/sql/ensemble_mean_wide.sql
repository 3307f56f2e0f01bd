-- Row-wise mean of the member columns that are neither NULL nor NaN, per
-- distinct row of the wide extract, with the time text parsed.
WITH rows AS (SELECT DISTINCT * FROM tmax_wide),
numbered AS (SELECT row_number() OVER () AS rid, * FROM rows),
long AS (UNPIVOT numbered ON COLUMNS('^m[0-9]+$') INTO NAME model VALUE v),
agg AS (SELECT rid, avg(v) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)) AS mean,
               count(v) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)) AS n FROM long GROUP BY rid)
SELECT n.lat, n.lon, try_strptime(n.time, '%Y-%m-%d %H:%M:%S') AS time, a.mean,
       CAST(coalesce(a.n, 0) AS INTEGER) AS n_members
FROM numbered n LEFT JOIN agg a USING (rid)
