WITH
-- include telemetry_rewards
, placed AS (
    SELECT *, row_number() OVER (PARTITION BY vm_id ORDER BY row_id) - 1 AS i, count(*) OVER (PARTITION BY vm_id) AS n
    FROM rewarded
)
SELECT a.row_id, a.vm_id, a.i // 200 AS episode_no, (a.i % 200 + 1)::INT AS step_no, a.state_id,
    b.row_id AS next_row_id, b.state_id AS next_state_id, step_no = 200 OR b.i = 0 AS done
FROM placed AS a JOIN placed AS b ON a.vm_id = b.vm_id AND b.i = (a.i + 1) % a.n
