-- Ids as stored present in both splits of each split pair.
WITH s AS (SELECT DISTINCT id, split FROM ticket_corpus WHERE split IN ('train', 'validation', 'test'))
SELECT p.pair, x.id
FROM (VALUES ('train_validation', 'train', 'validation'), ('train_test', 'train', 'test'), ('validation_test', 'validation', 'test')) p(pair, a, b)
JOIN s x ON x.split = p.a
JOIN s y ON y.split = p.b AND y.id = x.id
