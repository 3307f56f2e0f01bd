-- State of every result partition that a job's text inserts into.
WITH listed AS (SELECT DISTINCT ON (job_id) * FROM job_history),
found AS (
    SELECT *, regexp_extract(sql_text,
        '(?i)insert\s+into\s+(\S+?)\s*partition\s*\(\s*percentile\s*=\s*(\d+)\s*,\s*event_kind\s*=\s*''([^'']*)''\s*,\s*member_id\s*=\s*(\d+)\s*\)',
        ['t', 'p', 'k', 'm']) AS x
    FROM listed WHERE sql_text IS NOT NULL
),
counted AS (
    SELECT x.t AS table_name, CAST(x.p AS INTEGER) AS percentile, x.k AS event_kind, CAST(x.m AS INTEGER) AS member_id,
           count(*) AS jobs, count(*) FILTER (status = 'SUCCESS') AS succeeded,
           count(*) FILTER (status IN ('RUNNING', 'WAITING')) AS unfinished,
           max(end_time) FILTER (status = 'SUCCESS') AS last_success
    FROM found WHERE x.t <> '' GROUP BY ALL
)
SELECT *, CASE WHEN succeeded > 1 THEN 'doubled' WHEN succeeded = 1 THEN 'stored'
               WHEN unfinished > 0 THEN 'pending' ELSE 'missing' END AS state
FROM counted
