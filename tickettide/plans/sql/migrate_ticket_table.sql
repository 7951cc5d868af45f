-- The seven original ticket columns upgraded with five null prediction columns.
SELECT id, title, description, status, priority, NULL::VARCHAR AS predicted_category,
       NULL::DECIMAL(8, 6) AS prediction_confidence, NULL::VARCHAR AS model_version,
       NULL::VARCHAR AS prediction_status, NULL::TIMESTAMP AS prediction_created_at, created_at, updated_at
FROM tickets
