WITH
-- include telemetry_rewards
, placed AS (
    SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS i FROM rewarded JOIN policy USING (state_id)
), ticks AS (
    SELECT n, unnest(range((n + 199) // 200 * 200)) AS tick FROM (SELECT count(*) AS n FROM placed)
), steps AS (
    SELECT tick // 200 AS episode, a.tenths, b.sla_breach, unnest(['greedy', 'uniform']) AS policy_name,
        unnest([[(a.action_no = k)::DOUBLE FOR k IN range(4)], [0.25, 0.25, 0.25, 0.25]]) AS mix
    FROM ticks JOIN placed AS a ON a.i = tick % n JOIN placed AS b ON b.i = (tick + 1) % n
), totals AS (
    SELECT *, sum(list_dot_product(tenths, mix)) OVER (PARTITION BY policy_name, episode) / 10 AS total FROM steps
), summary AS (
    SELECT policy_name, count(DISTINCT episode) AS episodes, avg(total) AS mean_reward,
        stddev_pop(total) AS std_reward, min(total) AS min_reward, max(total) AS max_reward,
        [100 * avg(mix[1]), 100 * avg(mix[2]), 100 * avg(mix[3]), 100 * avg(mix[4])] AS action_pcts,
        100 * avg(sla_breach::INT) AS sla_pct
    FROM totals GROUP BY policy_name
)
SELECT * EXCLUDE (base), sla_pct <= 10 AS meets_sla, if(base = 0, 0, 100 * (mean_reward - base) / abs(base)) AS lift_pct
FROM (SELECT *, max(mean_reward) FILTER (policy_name = 'uniform') OVER () AS base FROM summary)
