-- Mean, longest and total run time of the 100 most recent finished jobs.
WITH j AS (SELECT DISTINCT job_id, start_time, end_time FROM job_history WHERE end_time IS NOT NULL),
recent AS (SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS s FROM j
           ORDER BY start_time DESC, job_id DESC LIMIT 100)
SELECT count(*) AS jobs, avg(s) AS mean_seconds, max(s) AS max_seconds, sum(s) AS serial_seconds,
       avg(s) / 60 AS mean_minutes, max(s) / 60 AS max_minutes, sum(s) / 60 AS serial_minutes
FROM recent
