WITH
-- include class_tallies
SELECT model_name, c::VARCHAR AS class_name, t::BIGINT AS support, class_precision, class_recall, f1 FROM tallies
UNION ALL
SELECT model_name, 'macro', sum(t)::BIGINT, avg(class_precision), avg(class_recall), avg(f1)
FROM tallies GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', sum(t)::BIGINT,
    sum(t * class_precision) / sum(t), sum(t * class_recall) / sum(t), sum(t * f1) / sum(t)
FROM tallies GROUP BY model_name
