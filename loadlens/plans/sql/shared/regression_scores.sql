errors AS (
    SELECT *, actual - predicted AS e FROM regression_predictions WHERE isfinite(actual) AND isfinite(predicted)
), scores AS (
    SELECT model_name, split_name, count(*) AS n,
        if(min(actual) = max(actual), (max(abs(e)) = 0)::DOUBLE, 1 - avg(e * e) / var_pop(actual)) AS r2,
        sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, 100 * avg(abs(e / nullif(actual, 0))) AS mape_pct,
        if(min(actual) = max(actual), (min(e) = max(e))::DOUBLE, 1 - var_pop(e) / var_pop(actual))
            AS explained_variance
    FROM errors GROUP BY ALL
)
