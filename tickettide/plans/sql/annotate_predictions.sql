-- Stored v0.1 predictions joined to every corpus row with the same id, with a correctness flag.
SELECT c.id, c.category, p.predicted_category, round(p.confidence, 6) AS confidence,
       coalesce(p.predicted_category = c.category, false) AS is_correct, p.model_version
FROM model_predictions p JOIN ticket_corpus c ON c.id = p.id
WHERE p.model_version = 'v0.1'
