WITH
-- include scored_classes
, ranked AS (
    SELECT model_name, class_no, actual = class_no AS hit, coalesce(probabilities[class_no + 1], 0) AS score,
        rank() OVER (PARTITION BY model_name, class_no ORDER BY score)
            + (count(*) OVER (PARTITION BY model_name, class_no, score) - 1) / 2 AS mid_rank
    FROM scored
    JOIN (SELECT DISTINCT model_name, actual AS class_no FROM scored WHERE split_name = 'test') USING (model_name)
    WHERE split_name = 'test'
), areas AS (
    SELECT model_name, class_no, count(*) FILTER (hit) AS positives, count(*) FILTER (NOT hit) AS negatives,
        (sum(mid_rank) FILTER (hit) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM ranked GROUP BY model_name, class_no
)
SELECT *, sum(auc * positives) OVER model / sum(positives) OVER model AS weighted_auc
FROM areas WINDOW model AS (PARTITION BY model_name)
