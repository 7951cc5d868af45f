-- Words (maximal runs of non-whitespace) in title, description and the combined text.
SELECT id, len(regexp_extract_all(coalesce(title, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))::BIGINT AS title_words, len(regexp_extract_all(coalesce(description, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))::BIGINT AS description_words,
       len(regexp_extract_all(coalesce(title, '') || ' ' || coalesce(description, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))::BIGINT AS text_words
FROM ticket_corpus
