-- Tickets after the status commands: the last valid status per ticket, updated_at moved only by real changes.
WITH c AS (
    SELECT DISTINCT seq, ts, id, status FROM ticket_commands
    WHERE op = 'set_status' AND status IN ('pendiente', 'en_proceso', 'resuelto')
      AND id IN (SELECT id FROM tickets)
), x AS (
    SELECT c.id, c.seq, c.ts, c.status,
           coalesce(lag(c.status) OVER (PARTITION BY c.id ORDER BY c.seq), t.status) AS prev
    FROM c JOIN tickets t ON t.id = c.id
), last_status AS (
    SELECT id, arg_max(status, seq) AS status FROM c GROUP BY id
), last_change AS (
    SELECT id, arg_max(ts, seq) AS ts FROM x WHERE status <> prev GROUP BY id
)
SELECT t.id, t.title, t.description, coalesce(s.status, t.status) AS status, t.priority, t.predicted_category,
       t.prediction_confidence, t.model_version, t.prediction_status, t.prediction_created_at, t.created_at,
       coalesce(ch.ts, t.updated_at) AS updated_at
FROM tickets t LEFT JOIN last_status s ON s.id = t.id LEFT JOIN last_change ch ON ch.id = t.id
