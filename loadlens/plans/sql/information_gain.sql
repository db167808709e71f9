WITH counts AS (
    SELECT feature, v, task_status, count(*) AS n
    FROM vm_telemetry UNPIVOT INCLUDE NULLS (v FOR feature IN (vm_id, task_type, task_priority))
    WHERE task_status IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY feature, v) AS in_value,
        sum(n) OVER (PARTITION BY feature, task_status) / sum(n) OVER (PARTITION BY feature) AS overall
    FROM counts
), gains AS (
    SELECT feature, count(DISTINCT [v]) AS feature_values, -sum(n * log2(overall)) / sum(n) AS label_entropy,
        -sum(n * log2(in_value)) / sum(n) AS remaining_entropy, greatest(label_entropy - remaining_entropy, 0) AS gain
    FROM shares GROUP BY feature
)
SELECT *, row_number() OVER (
    ORDER BY round(gain, 11) DESC, list_position(['vm_id', 'task_type', 'task_priority'], feature)
) = 1 AS is_best
FROM gains
