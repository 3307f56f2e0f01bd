-- One row per job id with all columns and elapsed seconds.
SELECT job_id, any_value(status) AS status, any_value(start_time) AS start_time, any_value(end_time) AS end_time,
       any_value(cpu_cost) AS cpu_cost, any_value(memory_cost) AS memory_cost, any_value(sql_text) AS sql_text,
       (epoch_us(any_value(end_time)) - epoch_us(any_value(start_time))) / 1e6 AS elapsed_seconds
FROM job_history GROUP BY job_id
