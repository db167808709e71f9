WITH
-- include measure_values
, ranges AS (
    SELECT measure, count(*) AS n, if(min(v) = max(v), 0.5, 0) AS pad, min(v) - pad AS lo, max(v) + pad AS hi
    FROM measure_values GROUP BY measure
), counts AS (
    SELECT measure, least(floor(40 * (v - lo) / (hi - lo)), 39)::INT AS bin_no, count(*) AS hits
    FROM measure_values JOIN ranges USING (measure) GROUP BY ALL
)
SELECT measure, bin_no, lo + bin_no * w AS lower_edge, lo + (bin_no + 1) * w AS upper_edge,
    coalesce(hits, 0) AS row_count, row_count / (n * w) AS density
FROM (SELECT *, (hi - lo) / 40 AS w, unnest(range(40))::INT AS bin_no FROM ranges)
LEFT JOIN counts USING (measure, bin_no)
