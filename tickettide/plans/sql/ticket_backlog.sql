-- Unresolved tickets per predicted category and priority, with their age on 1 February 2027.
SELECT predicted_category, priority, count(*)::BIGINT AS unresolved,
       count(*) FILTER (WHERE status = 'pendiente')::BIGINT AS untouched,
       min(created_at) AS oldest_created_at,
       median((epoch_us(TIMESTAMPTZ '2027-02-01 00:00:00+00') - epoch_us(created_at)) / 3600000000.0::DOUBLE)::DOUBLE
           AS median_age_hours
FROM tickets
WHERE status IS DISTINCT FROM 'resuelto'
GROUP BY predicted_category, priority
