readings AS (
    SELECT * REPLACE (
        if(isfinite(cpu_usage), cpu_usage, NULL) AS cpu_usage,
        if(isfinite(memory_usage), memory_usage, NULL) AS memory_usage,
        if(isfinite(network_traffic), network_traffic, NULL) AS network_traffic,
        if(isfinite(power_consumption), power_consumption, NULL) AS power_consumption,
        if(isfinite(num_executed_instructions), num_executed_instructions, NULL) AS num_executed_instructions,
        if(isfinite(execution_time), execution_time, NULL) AS execution_time,
        if(isfinite(energy_efficiency), energy_efficiency, NULL) AS energy_efficiency
    )
    FROM vm_telemetry
)
