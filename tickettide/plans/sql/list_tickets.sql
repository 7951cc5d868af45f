-- Pending tickets mentioning 'error' (case and accents ignored), newest first, with the match total.
WITH m AS (
    SELECT id, title, status, priority, created_at
    FROM tickets
    WHERE status = 'pendiente'
      AND (strip_accents(lower(title)) LIKE '%error%'
           OR coalesce(strip_accents(lower(description)) LIKE '%error%', false))
)
SELECT row_number() OVER (ORDER BY created_at DESC, id DESC)::BIGINT AS position, id, title, status, priority,
       created_at, count(*) OVER ()::BIGINT AS total
FROM m
