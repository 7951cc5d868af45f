-- Title + one space + description (nulls as empty), and the same with surrounding whitespace removed.
SELECT id, coalesce(title, '') || ' ' || coalesce(description, '') AS text, regexp_replace(coalesce(title, '') || ' ' || coalesce(description, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS scoring_text
FROM ticket_corpus
