-- Normalized texts present in both train and validation: the first ten and their total.
WITH t AS (
    SELECT DISTINCT regexp_replace(regexp_replace(lower(coalesce(title, '') || ' ' || coalesce(description, '')), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g') AS normalized, split FROM ticket_corpus WHERE split IN ('train', 'validation')
), shared AS (
    SELECT normalized FROM t GROUP BY normalized HAVING count(DISTINCT split) = 2
)
SELECT position::INTEGER AS position, normalized, (SELECT count(*) FROM shared)::BIGINT AS total
FROM (SELECT normalized, row_number() OVER (ORDER BY normalized) AS position FROM shared)
WHERE position <= 10
