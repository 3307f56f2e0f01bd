-- Cost of successful jobs started in July 2023.
WITH j AS (SELECT DISTINCT * FROM job_history),
ok AS (SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS s FROM j
       WHERE status = 'SUCCESS' AND end_time IS NOT NULL
         AND start_time >= TIMESTAMP '2023-07-01' AND start_time < TIMESTAMP '2023-08-01')
SELECT count(*) AS jobs, (epoch_us(max(end_time)) - epoch_us(min(start_time))) / 1e6 AS span_seconds,
       sum(s) AS total_seconds, min(s) AS min_seconds, sum(cpu_cost) AS cpu_cost, sum(memory_cost) AS memory_cost
FROM ok
