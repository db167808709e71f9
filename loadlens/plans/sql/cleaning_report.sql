WITH
-- include cleaned
, audits AS (
    SELECT measure AS column_name, count(*) - count(raw) AS missing, max(fill) AS fill_value,
        max(low) AS lower_fence, max(high) AS upper_fence,
        sum((x < low - 1e-9 OR x > high + 1e-9)::INT)::BIGINT AS outliers
    FROM filled JOIN fences USING (measure) GROUP BY measure
    UNION ALL BY NAME
    SELECT column_name, count(*) - count(v) AS missing
    FROM kept UNPIVOT INCLUDE NULLS (v FOR column_name IN (vm_id, datetime, task_type, task_priority, task_status))
    GROUP BY column_name
)
SELECT column_name, (SELECT count(*) FROM kept) AS kept_rows,
    (SELECT count(*) FROM vm_telemetry) - (SELECT count(*) FROM kept) AS repeats_removed,
    missing, 100 * missing / (SELECT count(*) FROM kept) AS missing_pct, fill_value, lower_fence, upper_fence, outliers
FROM audits
