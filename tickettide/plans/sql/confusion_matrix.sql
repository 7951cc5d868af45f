-- Zero-filled matrix of stored v0.1 predictions against true labels, over the label set.
WITH scored AS (
    SELECT c.category AS t, p.predicted_category AS pr
    FROM model_predictions p JOIN ticket_corpus c ON c.id = p.id
    WHERE p.model_version = 'v0.1'
)
SELECT a.label AS true_label, b.label AS predicted_label, a.ordinal::INTEGER AS true_ordinal,
       b.ordinal::INTEGER AS predicted_ordinal,
       (SELECT count(*) FROM scored WHERE t = a.label AND pr = b.label)::BIGINT AS rows
FROM label_set a CROSS JOIN label_set b
