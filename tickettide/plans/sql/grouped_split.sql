-- The split each leakage group goes to, with its eligible rows.
WITH eligible AS (
    SELECT regexp_replace(coalesce(c.category, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS label,
           regexp_replace(coalesce(c.template_family, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS family
    FROM ticket_corpus c
), ranked AS (
    SELECT label, family, count(*) AS n,
           row_number() OVER (PARTITION BY label ORDER BY sha256('20260625|' || label || '|' || family)) AS rank
    FROM eligible
    WHERE family <> '' AND label IN (SELECT label FROM label_set)
    GROUP BY label, family
)
SELECT label, family,
       CASE rank WHEN 1 THEN 'validation' WHEN 2 THEN 'test' ELSE 'train' END AS split,
       n::BIGINT AS rows
FROM ranked
