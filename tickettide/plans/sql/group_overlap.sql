-- Stripped (category, family) groups present in both splits of each split pair.
WITH s AS (
    SELECT DISTINCT regexp_replace(coalesce(category, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS category,
                    regexp_replace(coalesce(template_family, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS family, split
    FROM ticket_corpus WHERE split IN ('train', 'validation', 'test')
)
SELECT p.pair, x.category, x.family
FROM (VALUES ('train_validation', 'train', 'validation'), ('train_test', 'train', 'test'), ('validation_test', 'validation', 'test')) p(pair, a, b)
JOIN s x ON x.split = p.a
JOIN s y ON y.split = p.b AND y.category = x.category AND y.family = x.family
