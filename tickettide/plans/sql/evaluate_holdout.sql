-- Summary metrics of the stored v0.1 weights on every test-split corpus row, repeats included.
WITH src AS (
    SELECT row_number() OVER () AS id, title, description, category FROM ticket_corpus WHERE split = 'test'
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
), ranked AS (
    SELECT id, label, score,
           row_number() OVER (PARTITION BY id ORDER BY score DESC, label) AS r,
           sum(exp(score - m)) OVER (PARTITION BY id) AS z
    FROM top
), pred AS (
    SELECT id, label AS pr FROM ranked WHERE r = 1
), scored AS (
    SELECT s.category AS t, p.pr FROM src s LEFT JOIN pred p USING (id)
), per AS (
    SELECT l.label,
           count(*) FILTER (WHERE s.t = l.label AND s.pr = l.label) AS tp,
           count(*) FILTER (WHERE s.pr = l.label) AS np,
           count(*) FILTER (WHERE s.t = l.label) AS nt
    FROM label_set l CROSS JOIN scored s
    GROUP BY l.label
), f AS (
    SELECT nt, CASE WHEN np = 0 THEN 0.0 ELSE tp / np END AS p, CASE WHEN nt = 0 THEN 0.0 ELSE tp / nt END AS r
    FROM per
), g AS (
    SELECT nt, p, r, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1 FROM f
)
SELECT (SELECT count(*) FROM scored)::BIGINT AS rows,
       (SELECT count(*) FILTER (WHERE pr IS DISTINCT FROM t) FROM scored)::BIGINT AS errors,
       (SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE pr = t) / count(*) END FROM scored)::DOUBLE AS accuracy,
       (SELECT avg(p) FROM g)::DOUBLE AS macro_precision,
       (SELECT avg(r) FROM g)::DOUBLE AS macro_recall,
       (SELECT avg(f1) FROM g)::DOUBLE AS macro_f1,
       (SELECT CASE WHEN sum(nt) = 0 THEN 0.0 ELSE sum(f1 * nt) / sum(nt) END FROM g)::DOUBLE AS weighted_f1
