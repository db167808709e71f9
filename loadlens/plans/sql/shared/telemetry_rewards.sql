source AS (
    SELECT *, true AS is_fitted FROM vm_telemetry
)
-- include rewards
