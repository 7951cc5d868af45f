-- Word-length statistics of title, description and combined text for train and validation.
WITH words AS (
    SELECT split, 'title' AS field, len(regexp_extract_all(coalesce(title, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS w FROM ticket_corpus WHERE split IN ('train', 'validation')
    UNION ALL
    SELECT split, 'description', len(regexp_extract_all(coalesce(description, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) FROM ticket_corpus WHERE split IN ('train', 'validation')
    UNION ALL
    SELECT split, 'text', len(regexp_extract_all(coalesce(title, '') || ' ' || coalesce(description, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) FROM ticket_corpus WHERE split IN ('train', 'validation')
), grid AS (
    SELECT * FROM (VALUES ('train'), ('validation')) s(split)
    CROSS JOIN (VALUES ('title'), ('description'), ('text')) f(field)
)
SELECT g.split, g.field, coalesce(min(w.w), 0)::BIGINT AS min,
       coalesce(round_even(avg(w.w), 2), 0)::DOUBLE AS mean,
       coalesce(median(w.w), 0)::DOUBLE AS median, coalesce(max(w.w), 0)::BIGINT AS max
FROM grid g LEFT JOIN words w ON w.split = g.split AND w.field = g.field
GROUP BY g.split, g.field
