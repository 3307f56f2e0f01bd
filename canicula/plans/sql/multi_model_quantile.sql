-- Exact 98th percentile per cell of every member column of the wide extract.
WITH rows AS (SELECT DISTINCT * FROM tmax_wide),
long AS (UNPIVOT rows ON COLUMNS('^m[0-9]+$') INTO NAME model VALUE v)
SELECT lat, lon, model, quantile_cont(v, 0.98) AS quant
FROM long WHERE v IS NOT NULL AND NOT isnan(v)
GROUP BY lat, lon, model
