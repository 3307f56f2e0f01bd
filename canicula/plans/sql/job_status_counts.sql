-- Jobs in total, terminated, running, waiting and by final status.
WITH j AS (SELECT DISTINCT job_id, status FROM job_history)
SELECT count(*) AS total,
       count(*) FILTER (WHERE status IN ('SUCCESS', 'FAILED', 'CANCELLED')) AS terminated,
       count(*) FILTER (WHERE status = 'RUNNING') AS running,
       count(*) FILTER (WHERE status = 'WAITING') AS waiting,
       count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled
FROM j
