-- Headline metrics of stored v0.1 predictions: rows, accuracy, macro precision, recall and F1, errors.
WITH scored AS (
    SELECT c.category AS t, p.predicted_category AS pr
    FROM model_predictions p JOIN ticket_corpus c ON c.id = p.id
    WHERE p.model_version = 'v0.1'
), per AS (
    SELECT l.label, l.ordinal,
           (SELECT count(*) FROM scored WHERE t = l.label AND pr = l.label) AS tp,
           (SELECT count(*) FROM scored WHERE pr = l.label) AS np,
           (SELECT count(*) FROM scored WHERE t = l.label) AS nt
    FROM label_set l
), m AS (
    SELECT label, ordinal, nt,
           CASE WHEN np = 0 THEN 0.0 ELSE tp / np END AS precision,
           CASE WHEN nt = 0 THEN 0.0 ELSE tp / nt END AS recall
    FROM per
), f AS (
    SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
    FROM m
)
SELECT (SELECT count(*) FROM scored)::BIGINT AS rows,
       (SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE pr = t) / count(*) END FROM scored)::DOUBLE AS accuracy,
       (SELECT avg(precision) FROM f)::DOUBLE AS macro_precision,
       (SELECT avg(recall) FROM f)::DOUBLE AS macro_recall,
       (SELECT avg(f1) FROM f)::DOUBLE AS macro_f1,
       (SELECT count(*) FILTER (WHERE pr IS DISTINCT FROM t) FROM scored)::BIGINT AS errors
