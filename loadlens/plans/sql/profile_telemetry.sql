WITH
-- include measure_values
SELECT measure AS column_name, 'numeric' AS kind, count(*) AS total_rows, count(v) AS present,
    count(DISTINCT v) AS distinct_values, 100 * (count(*) - count(v)) / count(*) AS missing_pct,
    avg(v) AS mean, stddev_samp(v) AS std, min(v) AS minimum, quantile_cont(v, 0.25) AS q1, median(v) AS median,
    quantile_cont(v, 0.75) AS q3, max(v) AS maximum, if(count(v) > 2 AND min(v) = max(v), 0, skewness(v)) AS skewness
FROM cells GROUP BY measure
UNION ALL BY NAME
SELECT column_name, 'text' AS kind, count(*) AS total_rows, count(v) AS present,
    count(DISTINCT v) AS distinct_values, 100 * (count(*) - count(v)) / count(*) AS missing_pct
FROM readings UNPIVOT INCLUDE NULLS (v FOR column_name IN (vm_id, datetime, task_type, task_priority, task_status))
GROUP BY column_name
