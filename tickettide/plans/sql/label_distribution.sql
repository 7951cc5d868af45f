-- Rows per label of the label set within each stored split value, zeros included.
WITH keyed AS (
    SELECT split, regexp_replace(coalesce(category, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS label FROM ticket_corpus
), splits AS (SELECT DISTINCT split FROM keyed)
SELECT s.split, l.label, l.ordinal::INTEGER AS ordinal,
       (SELECT count(*) FROM keyed k WHERE k.label = l.label AND k.split IS NOT DISTINCT FROM s.split)::BIGINT AS rows
FROM splits s CROSS JOIN label_set l
