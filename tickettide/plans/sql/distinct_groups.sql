-- Rows and distinct stored (category, template_family) groups per split.
SELECT split, count(*)::BIGINT AS rows,
       count(DISTINCT CASE WHEN category IS NOT NULL AND template_family IS NOT NULL
                           THEN [category, template_family] END)::BIGINT AS groups
FROM ticket_corpus
WHERE split IS NOT NULL
GROUP BY split
