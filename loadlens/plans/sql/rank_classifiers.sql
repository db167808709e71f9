WITH
-- include class_tallies
, scores AS (
    SELECT model_name, sum(h) / sum(t) AS accuracy, sum(t * f1) / sum(t) AS weighted_f1 FROM tallies GROUP BY ALL
), per_fold AS (
    SELECT model_name, fold_no, avg((actual = predicted)::INT) AS share FROM class_predictions
    WHERE split_name = 'cv' AND fold_no IS NOT NULL GROUP BY ALL
)
SELECT model_name, accuracy, weighted_f1, count(share)::INT AS folds, avg(share) AS cv_mean,
    stddev_pop(share) AS cv_std, row_number() OVER (ORDER BY round(weighted_f1, 4) DESC, model_name)::INT AS place,
    place <= 6 AS in_top_six
FROM scores LEFT JOIN per_fold USING (model_name) GROUP BY model_name, accuracy, weighted_f1
