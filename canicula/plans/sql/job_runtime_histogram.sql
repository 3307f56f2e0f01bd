-- Successful job run times in ten equal-width bins, empty bins included.
WITH j AS (SELECT DISTINCT job_id, status, start_time, end_time FROM job_history),
v AS (SELECT (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS s FROM j
      WHERE status = 'SUCCESS' AND end_time IS NOT NULL),
st AS (SELECT min(s) AS lo, max(s) AS hi, (max(s) - min(s)) / 10 AS w FROM v),
b AS (SELECT CASE WHEN st.hi = st.lo THEN 1 ELSE least(CAST(floor((v.s - st.lo) / st.w) AS INTEGER) + 1, 10) END AS bin
      FROM v, st),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11))
SELECT bins.bin, st.lo + (bins.bin - 1) * st.w AS lower, st.lo + bins.bin * st.w AS upper,
       (SELECT count(*) FROM b WHERE b.bin = bins.bin) AS jobs
FROM bins, st
