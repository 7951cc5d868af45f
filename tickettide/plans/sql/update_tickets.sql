-- Tickets after the update commands: the last valid edit per ticket, updated_at moved only by real changes.
WITH c AS (
    SELECT DISTINCT seq, ts, id, title, description, status, priority FROM ticket_commands
    WHERE op = 'update' AND id IN (SELECT id FROM tickets)
      AND title IS NOT NULL AND regexp_replace(title, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' AND length(title) <= 255
      AND status IN ('pendiente', 'en_proceso', 'resuelto') AND priority IN ('baja', 'media', 'alta')
), x AS (
    SELECT c.*,
           CASE WHEN row_number() OVER w = 1 THEN t.title ELSE lag(c.title) OVER w END AS p_title,
           CASE WHEN row_number() OVER w = 1 THEN t.description ELSE lag(c.description) OVER w END AS p_description,
           CASE WHEN row_number() OVER w = 1 THEN t.status ELSE lag(c.status) OVER w END AS p_status,
           CASE WHEN row_number() OVER w = 1 THEN t.priority ELSE lag(c.priority) OVER w END AS p_priority
    FROM c JOIN tickets t ON t.id = c.id
    WINDOW w AS (PARTITION BY c.id ORDER BY c.seq)
), last_edit AS (
    SELECT id, arg_max(struct_pack(title := title, description := description, status := status, priority := priority), seq) AS e
    FROM c GROUP BY id
), last_change AS (
    SELECT id, arg_max(ts, seq) AS ts FROM x
    WHERE title IS DISTINCT FROM p_title OR description IS DISTINCT FROM p_description
       OR status IS DISTINCT FROM p_status OR priority IS DISTINCT FROM p_priority
    GROUP BY id
)
SELECT t.id,
       CASE WHEN l.id IS NULL THEN t.title ELSE l.e.title END AS title,
       CASE WHEN l.id IS NULL THEN t.description ELSE l.e.description END AS description,
       CASE WHEN l.id IS NULL THEN t.status ELSE l.e.status END AS status,
       CASE WHEN l.id IS NULL THEN t.priority ELSE l.e.priority END AS priority,
       t.predicted_category, t.prediction_confidence, t.model_version, t.prediction_status,
       t.prediction_created_at, t.created_at, coalesce(ch.ts, t.updated_at) AS updated_at
FROM tickets t LEFT JOIN last_edit l ON l.id = t.id LEFT JOIN last_change ch ON ch.id = t.id
