WITH
-- include decisions
SELECT row_id, state_id, chosen AS action_no, earned / 10 AS reward, sla_breach FROM decisions
