WITH
-- include clustered
, cells AS (
    SELECT algorithm_name, cluster_no, unnest(range(4))::INT AS feature_no, unnest(features) AS x FROM clustered
), overall AS (
    SELECT algorithm_name, feature_no, count(*) AS n, count_if(cluster_no = -1) AS noise, min(x) AS lo, max(x) AS hi
    FROM cells GROUP BY ALL
)
SELECT algorithm_name, cluster_no, feature_no, count(*) AS points, 100 * count(*) / max(n - noise) AS share_pct,
    max(100 * noise / n) AS noise_pct, avg(x) AS mean, stddev_samp(x) AS std,
    avg((x - lo) / (hi - lo + 1e-9)) AS scaled_mean
FROM cells JOIN overall USING (algorithm_name, feature_no) WHERE cluster_no != -1 GROUP BY ALL
