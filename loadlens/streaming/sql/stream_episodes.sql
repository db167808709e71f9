WITH
-- include decisions
SELECT row_id, vm_id, i // 200 AS episode_no, (i % 200 + 1)::INT AS step_no,
    sum(earned) OVER (PARTITION BY vm_id, i // 200 ORDER BY i) / 10 AS running_reward, i % 200 = 199 AS done
FROM (SELECT *, row_number() OVER (PARTITION BY vm_id ORDER BY row_id) - 1 AS i FROM decisions)
