-- The tickets named by the distinct command ids, with a found flag.
SELECT r.id, t.id IS NOT NULL AS found, t.title, t.status, t.priority, t.created_at
FROM (SELECT DISTINCT id FROM ticket_commands WHERE id IS NOT NULL) r
LEFT JOIN tickets t ON t.id = r.id
