-- Repeated normalized titles and descriptions: distinct repeated values and their rows.
WITH vals AS (
    SELECT 'title' AS field, regexp_replace(regexp_replace(lower(coalesce(title, '')), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g') AS value FROM ticket_corpus
    UNION ALL
    SELECT 'description', regexp_replace(regexp_replace(lower(coalesce(description, '')), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g') FROM ticket_corpus
), rep AS (
    SELECT field, value, count(*) AS n FROM vals WHERE value <> '' GROUP BY 1, 2 HAVING count(*) > 1
)
SELECT f.field, count(rep.value)::BIGINT AS repeated_values, coalesce(sum(rep.n), 0)::BIGINT AS rows
FROM (VALUES ('title'), ('description')) f(field) LEFT JOIN rep ON rep.field = f.field
GROUP BY f.field
