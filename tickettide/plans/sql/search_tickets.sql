-- Tickets whose title or description contains 'codigo', ignoring case and accents.
SELECT id, title
FROM tickets
WHERE strip_accents(lower(title)) LIKE '%codigo%'
   OR coalesce(strip_accents(lower(description)) LIKE '%codigo%', false)
