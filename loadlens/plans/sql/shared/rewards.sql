-- Follows a table `source`, whose rows with `is_fitted` fix the scaling and the policy.
, complete AS (
    FROM source
    WHERE isfinite(cpu_usage) AND isfinite(memory_usage) AND isfinite(network_traffic)
        AND isfinite(power_consumption) AND isfinite(execution_time) AND isfinite(energy_efficiency)
), state_values AS (
    SELECT row_id, vm_id, is_fitted, measure, v FROM complete UNPIVOT (v FOR measure IN (
        cpu_usage AS cpu, memory_usage AS memory, network_traffic AS traffic,
        power_consumption AS power, execution_time AS duration, energy_efficiency AS efficiency
    ))
), ranges AS (
    SELECT measure, min(v) AS lo, max(v) AS hi FROM state_values WHERE is_fitted GROUP BY measure
), scaled AS (
    FROM (
        SELECT row_id, vm_id, is_fitted, measure, if(lo = hi, 0, (v - lo) / (hi - lo)) AS x
        FROM state_values JOIN ranges USING (measure)
    ) PIVOT (max(x) FOR measure IN (cpu, memory, traffic, power, duration, efficiency))
), rewarded AS (
    SELECT row_id, coalesce(vm_id, 'unknown_id') AS vm_id, is_fitted, duration > 0.85 AS sla_breach,
        list_dot_product([3125, 625, 125, 25, 5, 1], [
            (x >= 0.2)::INT + (x >= 0.4)::INT + (x >= 0.6)::INT + (x >= 0.8)::INT
            FOR x IN [cpu, memory, traffic, power, duration, efficiency]
        ])::INT AS state_id,
        [earned - 1 - if(duration > 0.85, 15, 0) + if(efficiency > 0.7, 5, 0) FOR earned IN [
            CASE WHEN cpu < 0.3 AND memory < 0.3 THEN 20 WHEN cpu > 0.7 THEN -15 ELSE 3 END,
            CASE WHEN cpu BETWEEN 0.3 AND 0.7 THEN 10 ELSE -3 END,
            CASE WHEN cpu > 0.75 OR memory > 0.75 THEN 20 WHEN cpu < 0.3 THEN -5 ELSE 4 END,
            CASE WHEN power > 0.7 THEN 18 ELSE -5 END
        ]] AS tenths
    FROM scaled
), policy AS (
    SELECT state_id, count(*) AS row_count, action_no, sum(earned) / 10 / count(*) AS mean_reward
    FROM (SELECT state_id, unnest(range(4))::INT AS action_no, unnest(tenths) AS earned FROM rewarded WHERE is_fitted)
    GROUP BY state_id, action_no
    QUALIFY row_number() OVER (PARTITION BY state_id ORDER BY sum(earned) DESC, action_no) = 1
)
