WITH
-- include regression_scores
, shown AS (
    SELECT model_name, round(r2, 4) AS r2, round(rmse, 4) AS rmse, round(mae, 4) AS mae
    FROM scores WHERE split_name = 'test'
), parts AS (
    SELECT *,
        (r2 - min(r2) OVER ()) / (max(r2) OVER () - min(r2) OVER () + 1e-9) AS fit,
        1 - (rmse - min(rmse) OVER ()) / (max(rmse) OVER () - min(rmse) OVER () + 1e-9) AS squared,
        1 - (mae - min(mae) OVER ()) / (max(mae) OVER () - min(mae) OVER () + 1e-9) AS plain
    FROM shown
)
SELECT model_name, r2, rmse, mae, round(fit, 4) AS r2_score, round(squared, 4) AS rmse_score,
    round(plain, 4) AS mae_score, round(0.4 * fit + 0.3 * squared + 0.3 * plain, 4) AS composite,
    row_number() OVER (ORDER BY composite DESC, model_name)::INT AS place
FROM parts
