SELECT row_id,
    (ntile(5) OVER (ORDER BY row_id) - 1)::INT AS fold_no,
    if(task_status IS NULL, NULL, ntile(5) OVER (PARTITION BY task_status ORDER BY row_id) - 1)::INT
        AS stratified_fold_no
FROM vm_telemetry
