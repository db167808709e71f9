WITH
-- include cleaned
SELECT task_type,
    CASE WHEN cpu_usage <= 0 THEN 'Unbinned' WHEN cpu_usage <= 30 THEN 'Low' WHEN cpu_usage <= 60 THEN 'Medium'
        WHEN cpu_usage <= 85 THEN 'High' WHEN cpu_usage <= 100 THEN 'Critical' ELSE 'Unbinned' END AS cpu_load_level,
    count(*) AS row_count,
    avg(num_executed_instructions / (execution_time + 1e-9)) AS mean_throughput,
    avg(power_consumption) AS mean_power
FROM cleaned GROUP BY ALL
