-- Terms behind the stored v0.1 weights' errors on the validation split: the ten strongest per pair of labels.
WITH src AS (
    SELECT row_number() OVER () AS id, title, description, category FROM ticket_corpus WHERE split = 'validation'
), w AS (
    SELECT id, regexp_extract_all(strip_accents(lower(coalesce(title, '') || ' ' || coalesce(description, ''))), '[\p{L}\p{N}_]{2,}') AS words
    FROM src
    WHERE regexp_replace(coalesce(title, '') || ' ' || coalesce(description, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
), terms AS (
    SELECT id, unnest(words || list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])) AS term
    FROM w
), mw AS (
    SELECT DISTINCT label, term, idf, weight FROM model_weights WHERE model_version = 'v0.1'
), vocab AS (
    SELECT term, max(idf) AS idf FROM mw WHERE term IS NOT NULL GROUP BY term
), raw AS (
    SELECT t.id, t.term, count(*) * v.idf AS raw FROM terms t JOIN vocab v USING (term) GROUP BY t.id, t.term, v.idf
), x AS (
    SELECT id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS x FROM raw
), dot AS (
    SELECT x.id, mw.label, sum(mw.weight * x.x) AS s FROM x JOIN mw USING (term) GROUP BY x.id, mw.label
), scores AS (
    SELECT w.id, l.label, coalesce(b.weight, 0) + coalesce(d.s, 0) AS score
    FROM w CROSS JOIN label_set l
    LEFT JOIN mw b ON b.label = l.label AND b.term IS NULL
    LEFT JOIN dot d ON d.id = w.id AND d.label = l.label
), top AS (
    SELECT id, label, score, max(score) OVER (PARTITION BY id) AS m FROM scores
), predicted AS (
    SELECT id, label AS predicted_label FROM scores
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY score DESC, label) = 1
), errors AS (
    SELECT id, category AS true_label, predicted_label
    FROM predicted JOIN src USING (id)
    WHERE category <> predicted_label AND category IN (SELECT label FROM label_set)
), pairs AS (
    SELECT true_label, predicted_label, count(*)::BIGINT AS errors FROM errors GROUP BY ALL
), pulls AS (
    SELECT true_label, predicted_label, x.term,
           sum(x.x * (coalesce(p.weight, 0) - coalesce(t.weight, 0))) AS contribution
    FROM errors JOIN x USING (id)
    LEFT JOIN mw p ON p.label = predicted_label AND p.term = x.term
    LEFT JOIN mw t ON t.label = true_label AND t.term = x.term
    GROUP BY ALL
)
SELECT true_label, predicted_label, errors,
       row_number() OVER (PARTITION BY true_label, predicted_label
                          ORDER BY round(contribution, 9) DESC, term)::INTEGER AS rank,
       term, contribution
FROM pulls JOIN pairs USING (true_label, predicted_label)
WHERE contribution > 0
QUALIFY rank <= 10
