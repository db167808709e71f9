source AS (
    SELECT *, false AS is_fitted FROM vm_telemetry UNION ALL BY NAME SELECT *, true AS is_fitted FROM workload_samples
)
-- include rewards
, decisions AS (
    SELECT row_id, vm_id, state_id, sla_breach, coalesce(action_no, 0) AS chosen, tenths[chosen + 1] AS earned
    FROM rewarded LEFT JOIN policy USING (state_id) WHERE NOT is_fitted
)
