-- Required and recommended corpus columns: presence and blank values of required ones.
SELECT 'id' AS column, 'required' AS kind, true AS present, count(*) FILTER (WHERE id IS NULL OR regexp_replace(id, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS blanks FROM ticket_corpus
UNION ALL
SELECT 'title' AS column, 'required' AS kind, true AS present, count(*) FILTER (WHERE title IS NULL OR regexp_replace(title, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS blanks FROM ticket_corpus
UNION ALL
SELECT 'description' AS column, 'required' AS kind, true AS present, count(*) FILTER (WHERE description IS NULL OR regexp_replace(description, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS blanks FROM ticket_corpus
UNION ALL
SELECT 'category' AS column, 'required' AS kind, true AS present, count(*) FILTER (WHERE category IS NULL OR regexp_replace(category, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS blanks FROM ticket_corpus
UNION ALL
SELECT 'source' AS column, 'required' AS kind, true AS present, count(*) FILTER (WHERE source IS NULL OR regexp_replace(source, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS blanks FROM ticket_corpus
UNION ALL
SELECT 'synthetic' AS column, 'required' AS kind, true AS present, count(*) FILTER (WHERE synthetic IS NULL OR regexp_replace(synthetic, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')::BIGINT AS blanks FROM ticket_corpus
UNION ALL
SELECT 'template_family', 'recommended', true, NULL::BIGINT
UNION ALL
SELECT 'generator_version', 'recommended', true, NULL::BIGINT
