WITH
-- include regression_scores
, flagged AS (
    SELECT model_name, e, quantile_cont(e, 0.25) OVER model AS q1, median(e) OVER model AS median,
        quantile_cont(e, 0.75) OVER model AS q3,
        e BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM errors WHERE split_name = 'test' WINDOW model AS (PARTITION BY model_name)
)
SELECT model_name, count(*) AS row_count, least(min(e) FILTER (inside), q1) AS low_whisker, q1, median, q3,
    greatest(max(e) FILTER (inside), q3) AS high_whisker, count(*) FILTER (NOT inside) AS outliers
FROM flagged GROUP BY model_name, q1, median, q3
