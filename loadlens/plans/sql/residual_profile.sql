WITH
-- include regression_scores
, ranges AS (
    SELECT model_name, count(*) AS n, if(min(e) = max(e), 0.5, 0) AS pad, min(e) - pad AS lo, max(e) + pad AS hi,
        avg(e) AS residual_mean, stddev_pop(e) AS residual_std
    FROM errors WHERE split_name = 'test' GROUP BY model_name
), counts AS (
    SELECT model_name, least(floor(40 * (e - lo) / (hi - lo)), 39)::INT AS bin_no, count(*) AS hits
    FROM errors JOIN ranges USING (model_name) WHERE split_name = 'test' GROUP BY ALL
), bins AS (
    SELECT *, (hi - lo) / 40 AS w, lo + (bin_no + 0.5) * w AS centre,
        exp(-pow((centre - residual_mean) / nullif(residual_std, 0), 2) / 2) / (residual_std * sqrt(2 * pi())) AS curve
    FROM (SELECT *, unnest(range(40))::INT AS bin_no FROM ranges)
)
SELECT model_name, bin_no, centre, coalesce(hits, 0) AS row_count, row_count / (n * w) AS density,
    if(curve < 1e-100, 0, curve) AS normal_density, residual_mean, residual_std
FROM bins LEFT JOIN counts USING (model_name, bin_no)
