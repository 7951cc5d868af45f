-- Tickets left after every delete command: an existing id is removed, other ids change nothing.
SELECT * FROM tickets
WHERE id NOT IN (SELECT id FROM ticket_commands WHERE op = 'delete' AND id IS NOT NULL)
