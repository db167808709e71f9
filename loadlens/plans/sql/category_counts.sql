SELECT column_name, category, count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share_pct,
    count(*) OVER (PARTITION BY column_name) AS categories,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) AS place
FROM vm_telemetry UNPIVOT (category FOR column_name IN (vm_id, task_type, task_priority, task_status))
GROUP BY column_name, category
