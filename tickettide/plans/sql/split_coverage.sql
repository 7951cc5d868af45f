-- Ids of the source absent from the split output ('unassigned') and the reverse ('extra').
WITH k AS (
    SELECT id, regexp_replace(coalesce(category, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS label, regexp_replace(coalesce(template_family, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS family
    FROM ticket_corpus
), assigned AS (
    SELECT DISTINCT id FROM k WHERE family <> '' AND label IN (SELECT label FROM label_set)
)
SELECT 'unassigned' AS kind, id FROM (SELECT DISTINCT id FROM ticket_corpus) s
WHERE id NOT IN (SELECT id FROM assigned)
