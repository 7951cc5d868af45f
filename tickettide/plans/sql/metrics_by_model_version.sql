-- Per stored model version: scored rows, errors, accuracy and macro F1 over the label set.
WITH scored AS (
    SELECT p.model_version AS v, c.category AS t, p.predicted_category AS pr
    FROM model_predictions p JOIN ticket_corpus c ON c.id = p.id
), per AS (
    SELECT v.v, l.label,
           count(*) FILTER (WHERE s.t = l.label AND s.pr = l.label) AS tp,
           count(*) FILTER (WHERE s.pr = l.label) AS np,
           count(*) FILTER (WHERE s.t = l.label) AS nt
    FROM (SELECT DISTINCT v FROM scored) v CROSS JOIN label_set l LEFT JOIN scored s ON s.v = v.v
    GROUP BY v.v, l.label
), f AS (
    SELECT v, CASE WHEN np = 0 OR nt = 0 OR tp = 0 THEN 0.0
                   ELSE 2.0 * (tp / np) * (tp / nt) / ((tp / np) + (tp / nt)) END AS f1
    FROM per
)
SELECT s.v AS model_version, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE s.pr IS DISTINCT FROM s.t)::BIGINT AS errors,
       (count(*) FILTER (WHERE s.pr = s.t) / count(*))::DOUBLE AS accuracy,
       (SELECT avg(f1) FROM f WHERE f.v = s.v)::DOUBLE AS macro_f1
FROM scored s
GROUP BY s.v
