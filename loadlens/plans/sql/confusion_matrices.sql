WITH
-- include class_tallies
, cells AS (
    SELECT model_name, a.c AS actual, b.c AS predicted FROM classes AS a JOIN classes AS b USING (model_name)
)
SELECT model_name, actual, predicted, count(sample_id) AS row_count,
    100 * count(sample_id) / nullif(sum(count(sample_id)) OVER (PARTITION BY model_name, actual), 0) AS actual_pct
FROM cells LEFT JOIN decided USING (model_name, actual, predicted) GROUP BY model_name, actual, predicted
