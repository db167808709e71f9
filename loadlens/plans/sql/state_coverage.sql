WITH visits AS (
    SELECT DISTINCT run_id, episode_no,
        [(x >= 0.2)::INT + (x >= 0.4)::INT + (x >= 0.6)::INT + (x >= 0.8)::INT FOR x IN this_state] AS state
    FROM agent_steps
    WHERE phase = 'train' AND len(this_state) = 6 AND len([x FOR x IN this_state IF isfinite(x)]) = 6
), episodes AS (
    SELECT run_id, episode_no, count(*)::INT AS episode_states, count_if(is_new)::INT AS new_states
    FROM (SELECT *, episode_no = min(episode_no) OVER (PARTITION BY run_id, state) AS is_new FROM visits) GROUP BY ALL
)
SELECT *, sum(new_states) OVER (PARTITION BY run_id ORDER BY episode_no)::INT AS states_seen FROM episodes
