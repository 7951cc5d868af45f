-- Prediction fields of every ticket under the stored v0.1 weights: predicted, or failed for blank text.
WITH w AS (
    SELECT id, regexp_extract_all(strip_accents(lower(coalesce(title, '') || ' ' || coalesce(description, ''))), '[\p{L}\p{N}_]{2,}') AS words
    FROM tickets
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
), ranked AS (
    SELECT id, label, score,
           row_number() OVER (PARTITION BY id ORDER BY score DESC, label) AS r,
           sum(exp(score - m)) OVER (PARTITION BY id) AS z
    FROM top
), predicted AS (
    SELECT id, label AS predicted_category, round_even(1.0 / z, 6) AS confidence FROM ranked WHERE r = 1
)
SELECT t.id, p.predicted_category, p.confidence::DECIMAL(8, 6) AS prediction_confidence,
       CASE WHEN p.id IS NOT NULL THEN 'v0.1' END AS model_version,
       CASE WHEN p.id IS NOT NULL THEN 'predicted' ELSE 'failed' END AS prediction_status,
       CASE WHEN p.id IS NOT NULL THEN t.created_at END AS prediction_created_at
FROM tickets t LEFT JOIN predicted p ON p.id = t.id
