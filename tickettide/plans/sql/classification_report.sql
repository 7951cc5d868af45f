-- Precision, recall, F1 and support per label of the set for stored v0.1 predictions, then macro and weighted averages.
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
SELECT label, precision::DOUBLE AS precision, recall::DOUBLE AS recall, f1::DOUBLE AS f1, nt::BIGINT AS support FROM f
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(nt)::BIGINT FROM f
UNION ALL
SELECT 'weighted avg',
       CASE WHEN sum(nt) = 0 THEN 0.0 ELSE sum(precision * nt) / sum(nt) END,
       CASE WHEN sum(nt) = 0 THEN 0.0 ELSE sum(recall * nt) / sum(nt) END,
       CASE WHEN sum(nt) = 0 THEN 0.0 ELSE sum(f1 * nt) / sum(nt) END,
       sum(nt)::BIGINT
FROM f
