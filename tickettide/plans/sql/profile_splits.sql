-- Leakage and coverage checks of train against validation, never reading test.
WITH tv AS (
    SELECT split, category, coalesce(category, '') || '::' || coalesce(template_family, '') AS grp,
           regexp_replace(regexp_replace(lower(coalesce(title, '') || ' ' || coalesce(description, '')), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g') AS normalized
    FROM ticket_corpus WHERE split IN ('train', 'validation')
), c AS (
    SELECT 'train_has_all_expected_categories' AS "check", 1 AS o,
           (SELECT count(*) FROM label_set l WHERE l.label NOT IN (SELECT category FROM tv WHERE split = 'train' AND category IS NOT NULL)) AS observed
    UNION ALL
    SELECT 'validation_has_all_expected_categories', 2,
           (SELECT count(*) FROM label_set l WHERE l.label NOT IN (SELECT category FROM tv WHERE split = 'validation' AND category IS NOT NULL))
    UNION ALL
    SELECT 'no_exact_text_overlap_train_validation', 3,
           (SELECT count(*) FROM (SELECT normalized FROM tv GROUP BY normalized HAVING count(DISTINCT split) = 2))
    UNION ALL
    SELECT 'no_family_overlap_train_validation', 4,
           (SELECT count(*) FROM (SELECT grp FROM tv GROUP BY grp HAVING count(DISTINCT split) = 2))
)
SELECT "check", observed = 0 AS passed, observed::BIGINT AS observed FROM c
UNION ALL
SELECT 'all_checks_passed', count(*) FILTER (WHERE observed <> 0) = 0, count(*) FILTER (WHERE observed <> 0)::BIGINT FROM c
