WITH
-- include cleaned
, candidates AS (
    FROM capped
    UNION ALL BY NAME
    FROM (
        SELECT row_id,
            cpu_usage / (memory_usage + 1e-9) AS cpu_memory_ratio,
            power_consumption / (num_executed_instructions + 1e-9) AS power_per_instruction,
            num_executed_instructions / (execution_time + 1e-9) AS throughput,
            (cpu_usage + memory_usage + network_traffic) / 3 AS system_load_index,
            cpu_usage * power_consumption AS cpu_power_interaction
        FROM cleaned
    ) UNPIVOT (x FOR measure IN (
        cpu_memory_ratio, power_per_instruction, throughput, system_load_index, cpu_power_interaction
    ))
), chosen AS (
    SELECT measure, skewness(x) AS skewness FROM candidates
    GROUP BY measure HAVING min(x) >= 0 AND min(x) < max(x) AND skewness(x) > 1.5
)
SELECT row_id, 'log_' || measure AS feature, ln(1 + x) AS log_value, skewness
FROM candidates JOIN chosen USING (measure)
