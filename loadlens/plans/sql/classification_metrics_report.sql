WITH
-- include class_tallies
SELECT model_name, sum(t)::BIGINT AS test_rows, sum(h) / sum(t) AS accuracy,
    avg(class_recall) FILTER (t > 0) AS balanced_accuracy,
    sum(t * class_precision) / sum(t) AS weighted_precision,
    sum(t * class_recall) / sum(t) AS weighted_recall,
    sum(t * f1) / sum(t) AS weighted_f1,
    coalesce(
        (sum(h) * sum(t) - sum(t * p)) / nullif(sqrt((sum(t) ^ 2 - sum(p * p)) * (sum(t) ^ 2 - sum(t * t))), 0), 0
    ) AS mcc,
    (sum(h) * sum(t) - sum(t * p)) / nullif(sum(t) ^ 2 - sum(t * p), 0) AS kappa
FROM tallies GROUP BY model_name
