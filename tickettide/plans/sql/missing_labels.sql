-- Labels of the set with no row in each of train, validation and test.
SELECT s.split, l.label
FROM (VALUES ('train'), ('validation'), ('test')) s(split) CROSS JOIN label_set l
WHERE NOT EXISTS (
    SELECT 1 FROM ticket_corpus c
    WHERE c.split = s.split AND regexp_replace(coalesce(c.category, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = l.label
)
