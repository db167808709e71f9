WITH
-- include telemetry_rewards
SELECT row_id, tenths[1] / 10 AS scale_down, tenths[2] / 10 AS hold, tenths[3] / 10 AS scale_up,
    tenths[4] / 10 AS migrate, sla_breach
FROM rewarded
