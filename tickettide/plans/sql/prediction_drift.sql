-- Per model version, week of scoring (UTC, weeks from Monday) and predicted category: count, share and mean confidence.
WITH k AS (
    SELECT model_version, date_trunc('week', timezone('UTC', scored_at))::DATE AS week, predicted_category, confidence
    FROM model_predictions
)
SELECT model_version, week, predicted_category, count(*)::BIGINT AS predictions,
       (count(*) / sum(count(*)) OVER (PARTITION BY model_version, week))::DOUBLE AS share,
       avg(confidence)::DOUBLE AS mean_confidence
FROM k
GROUP BY model_version, week, predicted_category
