SELECT row_id,
    dense_rank() OVER (ORDER BY coalesce(vm_id, 'nan')) - 1 AS vm_id_encoded,
    dense_rank() OVER (ORDER BY coalesce(datetime, 'nan')) - 1 AS datetime_encoded,
    dense_rank() OVER (ORDER BY coalesce(task_type, 'nan')) - 1 AS task_type_encoded,
    dense_rank() OVER (ORDER BY coalesce(task_priority, 'nan')) - 1 AS task_priority_encoded,
    dense_rank() OVER (ORDER BY coalesce(task_status, 'nan')) - 1 AS task_status_encoded
FROM vm_telemetry
