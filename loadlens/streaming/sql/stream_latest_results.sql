WITH
-- include quiz_entries
SELECT reg_no, count(*) AS sittings, max(started_at) AS started_at,
    arg_max(score, started_at) AS score, arg_max(grade, started_at) AS grade
FROM graded GROUP BY reg_no
