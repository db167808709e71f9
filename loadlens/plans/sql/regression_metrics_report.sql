WITH
-- include regression_scores
SELECT model_name, n AS test_rows, r2, if(n > 2, 1 - (1 - r2) * (n - 1) / (n - 2), NULL) AS adjusted_r2,
    rmse, mae, mape_pct, explained_variance, train_r2 - r2 AS overfit_gap
FROM scores LEFT JOIN (SELECT model_name, r2 AS train_r2 FROM scores WHERE split_name = 'train') USING (model_name)
WHERE split_name = 'test'
