entries AS (
    SELECT response_id, started_at, question_id, section_name, salt, letter_hash,
        upper(regexp_replace(reg_no, '^\s+|\s+$', '', 'g')) AS student,
        upper(regexp_replace(typed_letter, '^\s+|\s+$', '', 'g')) AS letter
    FROM quiz_responses JOIN quiz_key USING (question_id)
    WHERE length(student) >= 5 AND regexp_matches(full_name, '\S\s+\S') AND letter IN ('A', 'B', 'C', 'D')
    QUALIFY row_number() OVER (PARTITION BY student, started_at, question_id ORDER BY response_id) = 1
), answers AS (
    SELECT student AS reg_no, started_at, question_id, section_name, sha256(salt || letter) = letter_hash AS is_right
    FROM entries
    QUALIFY count(*) OVER (PARTITION BY student, started_at) = (SELECT count(*) FROM quiz_key)
), graded AS (
    SELECT reg_no, started_at, count_if(is_right)::INT AS score, count(*)::INT AS total,
        100 * score / total AS percentage,
        CASE WHEN percentage >= 90 THEN 'A' WHEN percentage >= 75 THEN 'B' WHEN percentage >= 60 THEN 'C'
            WHEN percentage >= 50 THEN 'D' ELSE 'F' END AS grade,
        coalesce(string_agg('Q' || question_id, '|' ORDER BY question_id) FILTER (NOT is_right), 'None')
            AS wrong_questions
    FROM answers GROUP BY reg_no, started_at
)
