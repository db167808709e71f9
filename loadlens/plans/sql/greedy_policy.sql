WITH
-- include telemetry_rewards
SELECT *, 100 * count(*) OVER (PARTITION BY action_no) / count(*) OVER () AS action_state_pct FROM policy
