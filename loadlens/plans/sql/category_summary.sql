WITH counts AS (
    SELECT column_name, category, count(*) AS n
    FROM vm_telemetry UNPIVOT (category FOR column_name IN (vm_id, datetime, task_type, task_priority, task_status))
    GROUP BY ALL
)
SELECT column_name, sum(n)::BIGINT AS present, count(*) AS distinct_values,
    first(category ORDER BY n DESC, category) AS commonest, max(n) AS commonest_rows
FROM counts GROUP BY column_name
