-- include readings
, cells AS (
    FROM readings UNPIVOT INCLUDE NULLS (v FOR measure IN (
        cpu_usage, memory_usage, network_traffic, power_consumption,
        num_executed_instructions, execution_time, energy_efficiency
    ))
), measure_values AS (
    FROM cells WHERE v IS NOT NULL
)
