-- include measure_values
, kept AS (
    SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM readings GROUP BY ALL
), filled AS (
    SELECT row_id, measure, v AS raw, median(v) OVER (PARTITION BY measure) AS fill, coalesce(raw, fill) AS x
    FROM cells SEMI JOIN kept USING (row_id)
), fences AS (
    SELECT measure, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM filled GROUP BY measure
), capped AS (
    SELECT row_id, measure, least(greatest(x, low), high) AS x FROM filled JOIN fences USING (measure)
), cleaned AS (
    SELECT
        numbers.*,
        coalesce(vm_id, (
            SELECT vm_id FROM kept WHERE vm_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        )) AS vm_id,
        coalesce(datetime, (
            SELECT datetime FROM kept WHERE datetime IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        )) AS datetime,
        coalesce(task_type, (
            SELECT task_type FROM kept WHERE task_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        )) AS task_type,
        coalesce(task_priority, (
            SELECT task_priority FROM kept WHERE task_priority IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        )) AS task_priority,
        coalesce(task_status, (
            SELECT task_status FROM kept WHERE task_status IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        )) AS task_status
    FROM kept JOIN (
        FROM capped PIVOT (max(x) FOR measure IN (
            cpu_usage, memory_usage, network_traffic, power_consumption,
            num_executed_instructions, execution_time, energy_efficiency
        ))
    ) AS numbers USING (row_id)
)
