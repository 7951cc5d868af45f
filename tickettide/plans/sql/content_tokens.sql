-- Content words: runs of Spanish letters of the normalized text, without words under 3 letters or stopwords.
SELECT id,
       list_filter(regexp_extract_all(regexp_replace(regexp_replace(lower(coalesce(title, '') || ' ' || coalesce(description, '')), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '[a-záéíóúñü]+'),
                   lambda t: length(t) >= 3 AND NOT list_contains(['a', 'al', 'algo', 'ante', 'antes', 'aunque', 'cada', 'como', 'con', 'contra', 'cuando', 'de', 'del', 'desde', 'despues', 'después', 'donde', 'dos', 'el', 'ella', 'ellos', 'en', 'entre', 'era', 'es', 'esa', 'ese', 'eso', 'esta', 'está', 'estan', 'están', 'este', 'esto', 'fue', 'ha', 'hace', 'hay', 'la', 'las', 'le', 'les', 'lo', 'los', 'mas', 'más', 'me', 'mi', 'mis', 'no', 'nos', 'o', 'para', 'pero', 'por', 'porque', 'que', 'qué', 'se', 'si', 'sí', 'sin', 'sobre', 'solo', 'su', 'sus', 'tambien', 'también', 'te', 'tengo', 'un', 'una', 'uno', 'varios', 'y', 'ya'], t)) AS tokens
FROM ticket_corpus
