-- The 15 most frequent content words per label in train; ties by first occurrence.
WITH r AS (
    SELECT category AS label,
           row_number() OVER (ORDER BY id NULLS FIRST, title NULLS FIRST, description NULLS FIRST) AS rn,
           list_filter(regexp_extract_all(regexp_replace(regexp_replace(lower(coalesce(title, '') || ' ' || coalesce(description, '')), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '[a-záéíóúñü]+'),
                       lambda t: length(t) >= 3 AND NOT list_contains(['a', 'al', 'algo', 'ante', 'antes', 'aunque', 'cada', 'como', 'con', 'contra', 'cuando', 'de', 'del', 'desde', 'despues', 'después', 'donde', 'dos', 'el', 'ella', 'ellos', 'en', 'entre', 'era', 'es', 'esa', 'ese', 'eso', 'esta', 'está', 'estan', 'están', 'este', 'esto', 'fue', 'ha', 'hace', 'hay', 'la', 'las', 'le', 'les', 'lo', 'los', 'mas', 'más', 'me', 'mi', 'mis', 'no', 'nos', 'o', 'para', 'pero', 'por', 'porque', 'que', 'qué', 'se', 'si', 'sí', 'sin', 'sobre', 'solo', 'su', 'sus', 'tambien', 'también', 'te', 'tengo', 'un', 'una', 'uno', 'varios', 'y', 'ya'], t)) AS toks
    FROM ticket_corpus
    WHERE split = 'train' AND category IN (SELECT label FROM label_set)
), t AS (
    SELECT label, rn, unnest(toks) AS token, generate_subscripts(toks, 1) AS pos FROM r
), c AS (
    SELECT label, token, count(*) AS count, min(rn * 100000000 + pos) AS first FROM t GROUP BY label, token
)
SELECT label, rank::INTEGER AS rank, token, count::BIGINT AS count
FROM (SELECT *, row_number() OVER (PARTITION BY label ORDER BY count DESC, first) AS rank FROM c)
WHERE rank <= 15
