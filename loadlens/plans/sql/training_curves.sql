WITH curves AS (
    SELECT run_id, metric, episode_no, metric_value,
        if(metric = 'reward', avg(metric_value) OVER (curve ROWS 29 PRECEDING),
            avg(metric_value) OVER (curve ROWS 19 PRECEDING)) AS smoothed,
        sum(metric_value) OVER curve AS running_total
    FROM (SELECT DISTINCT * FROM training_logs WHERE isfinite(metric_value) AND (metric != 'loss' OR metric_value > 0))
    WINDOW curve AS (PARTITION BY run_id, metric ORDER BY episode_no)
)
SELECT * REPLACE (
    if(abs(smoothed) < 1e-9, 0, smoothed) AS smoothed,
    if(abs(running_total) < 1e-9, 0, running_total) AS running_total
)
FROM curves
