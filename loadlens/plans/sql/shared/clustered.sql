clustered AS (
    FROM clustered_points
    WHERE cluster_no IS NOT NULL AND len(features) = 4 AND len([x FOR x IN features IF isfinite(x)]) = 4
)
