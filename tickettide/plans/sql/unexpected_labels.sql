-- Stripped categories outside the label set, with their rows.
SELECT label, count(*)::BIGINT AS rows
FROM (SELECT regexp_replace(coalesce(category, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS label FROM ticket_corpus) t
WHERE label NOT IN (SELECT label FROM label_set)
GROUP BY label
