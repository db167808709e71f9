decided AS (
    FROM class_predictions WHERE split_name = 'test' AND actual IS NOT NULL AND predicted IS NOT NULL
), classes AS (
    SELECT DISTINCT model_name, unnest([actual, predicted]) AS c FROM decided
), tallies AS (
    SELECT model_name, c, count_if(actual = c) AS t, count_if(predicted = c) AS p,
        count_if(actual = c AND predicted = c) AS h,
        if(p > 0, h / p, 0) AS class_precision, if(t > 0, h / t, 0) AS class_recall, 2 * h / (t + p) AS f1
    FROM decided JOIN classes USING (model_name) GROUP BY model_name, c
)
