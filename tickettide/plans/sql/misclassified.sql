-- Corpus rows whose stored v0.1 prediction is wrong, null predictions and labels included.
SELECT c.id, c.category, p.predicted_category, round(p.confidence, 6) AS confidence,
       false AS is_correct, p.model_version
FROM model_predictions p JOIN ticket_corpus c ON c.id = p.id
WHERE p.model_version = 'v0.1' AND NOT coalesce(p.predicted_category = c.category, false)
