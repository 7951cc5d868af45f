-- L2-normalized TF-IDF weight of every ticket term in the stored v0.1 vocabulary, in long form.
WITH w AS (
    SELECT id, regexp_extract_all(strip_accents(lower(coalesce(title, '') || ' ' || coalesce(description, ''))), '[\p{L}\p{N}_]{2,}') AS words
    FROM tickets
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
)
SELECT id, term, x AS weight FROM x
