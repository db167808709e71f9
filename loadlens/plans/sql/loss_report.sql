WITH
-- include regression_scores
,
-- include scored_classes
, losses AS (
    SELECT model_name, split_name, 'squared_error' AS loss_name, e * e AS loss FROM errors
    UNION ALL
    SELECT model_name, split_name, 'huber', if(abs(e) <= 1, e * e / 2, abs(e) - 0.5) FROM errors
    UNION ALL
    SELECT model_name, split_name, 'cross_entropy', -ln(least(greatest(probabilities[actual + 1], 1e-12), 1))
    FROM scored
    UNION ALL
    SELECT model_name, split_name, 'binary_cross_entropy', -ln(if(actual = 1, q, 1 - q))
    FROM (SELECT *, least(greatest(probabilities[2], 1e-12), 1 - 1e-12) AS q FROM scored WHERE len(probabilities) = 2)
)
SELECT model_name, split_name, loss_name, count(*) AS row_count, avg(loss) AS mean_loss FROM losses GROUP BY ALL
