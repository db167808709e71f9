WITH episodes AS (
    SELECT run_id, agent, episode_no, sum(reward) AS total, count(*) AS steps,
        count(*) FILTER (isfinite(next_state[5]) AND next_state[5] > 0.85) AS breaches
    FROM (SELECT DISTINCT * FROM agent_steps WHERE phase = 'eval' AND isfinite(reward)) GROUP BY ALL
), evaluation AS (
    SELECT run_id, agent, count(*) AS eval_episodes, avg(total) AS mean_reward, stddev_pop(total) AS std_reward,
        min(total) AS min_reward, max(total) AS max_reward, 100 * sum(breaches) / sum(steps) AS sla_pct
    FROM episodes GROUP BY ALL
), training AS (
    SELECT run_id, count(*) AS n, max(metric_value) AS best_train_reward,
        list_avg(list(metric_value ORDER BY episode_no DESC)[:100]) AS last_100_mean
    FROM (SELECT DISTINCT * FROM training_logs WHERE metric = 'reward' AND isfinite(metric_value)) GROUP BY run_id
)
SELECT run_id, agent, coalesce(n, 0) AS train_episodes, best_train_reward, last_100_mean,
    eval_episodes, mean_reward, std_reward, min_reward, max_reward, sla_pct
FROM evaluation LEFT JOIN training USING (run_id)
