-- Number of jobs running from each start or end until the next one.
WITH j AS (SELECT DISTINCT * FROM job_history),
spans AS (SELECT start_time AS a, CASE WHEN status = 'RUNNING' THEN NULL ELSE end_time END AS b FROM j
          WHERE status = 'RUNNING' OR (status <> 'WAITING' AND end_time > start_time)),
moments AS (SELECT DISTINCT moment FROM (SELECT a AS moment FROM spans UNION ALL SELECT b FROM spans) WHERE moment IS NOT NULL),
starts AS (SELECT a AS moment, count(*) AS started FROM spans GROUP BY a),
ends AS (SELECT b AS moment, count(*) AS ended FROM spans WHERE b IS NOT NULL GROUP BY b),
counted AS (
    SELECT moment, coalesce(started, 0) AS started, coalesce(ended, 0) AS ended,
           (SELECT count(*) FROM spans WHERE a <= m.moment AND (b IS NULL OR b > m.moment)) AS running
    FROM moments m LEFT JOIN starts USING (moment) LEFT JOIN ends USING (moment)
)
SELECT *, running = (SELECT max(running) FROM counted) AS is_peak FROM counted
