WITH
-- include measure_values
, pairs AS (
    SELECT a.measure AS target, b.measure AS other, count(a.v + b.v) AS pair_rows,
        if(isfinite(corr(a.v, b.v)), corr(a.v, b.v), NULL) AS correlation
    FROM cells AS a JOIN cells AS b ON a.row_id = b.row_id AND a.measure != b.measure
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY target ORDER BY round(correlation, 9) NULLS LAST, other)::INT AS place
FROM pairs
