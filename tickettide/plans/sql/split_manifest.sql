-- Checks of the grouped split output against its source: assignment, extras, overlaps, empty splits, label coverage.
WITH k AS (
    SELECT id, regexp_replace(coalesce(category, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS label, regexp_replace(coalesce(template_family, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS family
    FROM ticket_corpus
), e AS (
    SELECT * FROM k WHERE family <> '' AND label IN (SELECT label FROM label_set)
), ranked AS (
    SELECT label, family,
           row_number() OVER (PARTITION BY label ORDER BY sha256('20260625|' || label || '|' || family)) AS rank
    FROM (SELECT DISTINCT label, family FROM e)
), out AS (
    SELECT e.id, e.label, e.family,
           CASE r.rank WHEN 1 THEN 'validation' WHEN 2 THEN 'test' ELSE 'train' END AS split
    FROM e JOIN ranked r USING (label, family)
), c AS (
    SELECT 'all_rows_assigned' AS name, 1 AS o,
           (SELECT count(*) FROM (SELECT DISTINCT id FROM ticket_corpus) s WHERE id NOT IN (SELECT id FROM out)) AS observed
    UNION ALL SELECT 'no_extra_ids', 2,
           (SELECT count(*) FROM (SELECT DISTINCT id FROM out) s WHERE id NOT IN (SELECT id FROM ticket_corpus))
    UNION ALL SELECT 'no_id_overlap', 3,
           (SELECT count(*) FROM (SELECT id FROM out GROUP BY id HAVING count(DISTINCT split) > 1))
    UNION ALL SELECT 'no_group_overlap', 4,
           (SELECT count(*) FROM (SELECT label, family FROM out GROUP BY label, family HAVING count(DISTINCT split) > 1))
    UNION ALL SELECT 'no_empty_split', 5,
           (SELECT count(*) FROM (VALUES ('train'), ('validation'), ('test')) s(split)
            WHERE split NOT IN (SELECT split FROM out))
    UNION ALL SELECT 'every_label_in_every_split', 6,
           (SELECT count(*) FROM (VALUES ('train'), ('validation'), ('test')) s(split) CROSS JOIN label_set l
            WHERE NOT EXISTS (SELECT 1 FROM out WHERE out.split = s.split AND out.label = l.label))
)
SELECT name AS "check", observed = 0 AS passed, observed::BIGINT AS observed FROM c
UNION ALL
SELECT 'all_checks_passed', count(*) FILTER (WHERE observed <> 0) = 0, count(*) FILTER (WHERE observed <> 0)::BIGINT FROM c
