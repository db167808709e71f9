WITH
-- include quiz_entries
SELECT * FROM graded
