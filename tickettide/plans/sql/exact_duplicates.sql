-- Normalized combined texts shared by two or more corpus rows.
SELECT normalized, count(*)::BIGINT AS rows
FROM (SELECT regexp_replace(regexp_replace(lower(coalesce(title, '') || ' ' || coalesce(description, '')), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g') AS normalized FROM ticket_corpus) t
WHERE normalized <> ''
GROUP BY normalized
HAVING count(*) > 1
