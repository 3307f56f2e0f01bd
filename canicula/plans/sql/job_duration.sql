-- Elapsed time of every job in seconds, minutes and hours.
WITH j AS (SELECT DISTINCT job_id, status, start_time, end_time FROM job_history),
s AS (SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS seconds FROM j)
SELECT job_id, status, start_time, seconds, seconds / 60 AS minutes, seconds / 3600 AS hours FROM s
