-- The ticket table with confidence as a double.
SELECT id, title, description, status, priority, predicted_category,
       prediction_confidence::DOUBLE AS prediction_confidence, model_version, prediction_status,
       prediction_created_at, created_at, updated_at
FROM tickets
