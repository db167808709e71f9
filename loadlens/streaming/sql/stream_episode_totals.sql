WITH episodes AS (
    SELECT run_id, episode_no, count(*) AS step_count, sum(if(isfinite(reward), reward, 0)) AS total_reward,
        count(*) FILTER (isfinite(next_state[5]) AND next_state[5] > 0.85) AS sla_breaches,
        bool_or(done) AND count(*) = max(step_no) AS is_complete
    FROM (SELECT DISTINCT * FROM agent_steps WHERE phase = 'eval') GROUP BY ALL
)
SELECT * REPLACE (if(abs(total_reward) < 1e-9, 0, total_reward) AS total_reward) FROM episodes
