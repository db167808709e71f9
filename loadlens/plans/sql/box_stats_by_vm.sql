WITH
-- include measure_values
, named AS (
    SELECT coalesce(vm_id, 'unknown_id') AS vm_id, measure, v FROM measure_values
), quartiles AS (
    SELECT vm_id, measure, quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3
    FROM named GROUP BY ALL
), flagged AS (
    SELECT *, v BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM named JOIN quartiles USING (vm_id, measure)
)
SELECT vm_id, measure, count(*) AS row_count, least(min(v) FILTER (inside), q1) AS low_whisker, q1, median, q3,
    greatest(max(v) FILTER (inside), q3) AS high_whisker, count(*) FILTER (NOT inside) AS outliers
FROM flagged GROUP BY vm_id, measure, q1, median, q3
