-- Tickets in status en_proceso with priority alta, all columns as stored.
SELECT * FROM tickets WHERE status = 'en_proceso' AND priority = 'alta'
