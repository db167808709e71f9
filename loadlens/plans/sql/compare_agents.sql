WITH steps AS (
    SELECT DISTINCT *, if(action_no BETWEEN 0 AND 3, action_no, NULL) AS known_action
    FROM agent_steps WHERE phase = 'eval' AND isfinite(reward)
), rewards AS (
    SELECT agent, count(*) AS eval_episodes, avg(total) AS mean_reward, stddev_pop(total) AS std_reward,
        min(total) AS min_reward, max(total) AS max_reward
    FROM (SELECT agent, run_id, episode_no, sum(reward) AS total FROM steps GROUP BY ALL) GROUP BY agent
), behaviour AS (
    SELECT agent, 100 * count(*) FILTER (isfinite(next_state[5]) AND next_state[5] > 0.85) / count(*) AS sla_pct,
        [
            100 * avg((known_action = 0)::INT), 100 * avg((known_action = 1)::INT),
            100 * avg((known_action = 2)::INT), 100 * avg((known_action = 3)::INT)
        ] AS action_pcts,
        (SELECT mean_reward FROM rewards WHERE agent = 'random') AS base
    FROM steps GROUP BY agent
)
SELECT * EXCLUDE (base), sla_pct <= 10 AS meets_sla, if(base = 0, 0, 100 * (mean_reward - base) / abs(base)) AS lift_pct
FROM rewards JOIN behaviour USING (agent)
