-- Accuracy of stored predictions per model version and tenth of confidence, and from each tenth upwards.
WITH scored AS (
    SELECT p.model_version, p.confidence, least(floor(p.confidence * 10)::INTEGER + 1, 10) AS band,
           coalesce(p.predicted_category = c.category, false)::INTEGER AS correct
    FROM model_predictions p JOIN ticket_corpus c ON p.id = c.id
    WHERE p.confidence BETWEEN 0 AND 1
), banded AS (
    SELECT model_version, band, count(*)::BIGINT AS rows, avg(confidence)::DOUBLE AS mean_confidence,
           sum(correct) AS correct
    FROM scored
    GROUP BY model_version, band
)
SELECT model_version, band, rows, mean_confidence, (correct / rows)::DOUBLE AS accuracy,
       (sum(correct) OVER upward / sum(rows) OVER upward)::DOUBLE AS accuracy_from_here
FROM banded
WINDOW upward AS (PARTITION BY model_version ORDER BY band DESC)
