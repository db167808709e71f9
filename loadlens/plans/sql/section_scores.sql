WITH
-- include quiz_entries
SELECT reg_no, started_at, section_name, count_if(is_right)::INT AS correct, count(*)::INT AS total,
    CASE WHEN correct >= 0.75 * total THEN 'PASS' WHEN correct >= 0.5 * total THEN 'OK' ELSE 'FAIL' END AS verdict
FROM answers GROUP BY reg_no, started_at, section_name
