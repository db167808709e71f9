WITH
-- include cleaned
SELECT row_id, vm_id, datetime, cpu_usage, memory_usage, network_traffic, power_consumption,
    num_executed_instructions, execution_time, energy_efficiency, task_type, task_priority, task_status
FROM cleaned
