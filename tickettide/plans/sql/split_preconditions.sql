-- Everything that blocks a grouped split: unknown labels, blank families, missing labels, too few groups.
WITH k AS (
    SELECT regexp_replace(coalesce(category, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS label, regexp_replace(coalesce(template_family, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS family
    FROM ticket_corpus
), per AS (
    SELECT label, count(*) AS n, count(*) FILTER (WHERE family = '') AS blank,
           count(DISTINCT CASE WHEN family <> '' THEN family END) AS families
    FROM k GROUP BY label
)
SELECT 'unknown_label' AS problem, label AS value, n::BIGINT AS rows FROM per
WHERE label NOT IN (SELECT label FROM label_set)
UNION ALL
SELECT 'blank_family', l.label, per.blank::BIGINT FROM label_set l JOIN per USING (label) WHERE per.blank > 0
UNION ALL
SELECT 'missing_label', l.label, 0::BIGINT FROM label_set l LEFT JOIN per USING (label) WHERE per.n IS NULL
UNION ALL
SELECT 'too_few_groups', l.label, coalesce(per.families, 0)::BIGINT
FROM label_set l LEFT JOIN per USING (label) WHERE coalesce(per.families, 0) < 3
