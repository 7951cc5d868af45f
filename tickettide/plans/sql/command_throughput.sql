-- Commands per operation and UTC hour of arrival, and the share of them that break a rule.
WITH commands AS (SELECT DISTINCT ON (seq) * FROM ticket_commands),
reasons AS (
    SELECT op, ts,
        CASE
            WHEN op IS NULL OR op NOT IN ('create', 'update', 'set_status', 'delete') THEN 'unknown_op'
            WHEN op IN ('create', 'update') AND (title IS NULL OR regexp_replace(title, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') THEN 'blank_title'
            WHEN op = 'create' AND coalesce(status, '') <> '' AND status NOT IN ('pendiente', 'en_proceso', 'resuelto') THEN 'invalid_status'
            WHEN op IN ('update', 'set_status') AND (status IS NULL OR status NOT IN ('pendiente', 'en_proceso', 'resuelto')) THEN 'invalid_status'
            WHEN op = 'create' AND coalesce(priority, '') <> '' AND priority NOT IN ('baja', 'media', 'alta') THEN 'invalid_priority'
            WHEN op = 'update' AND (priority IS NULL OR priority NOT IN ('baja', 'media', 'alta')) THEN 'invalid_priority'
            WHEN op IN ('create', 'update') AND length(title) > 255 THEN 'title_too_long'
        END AS reason
    FROM commands
)
SELECT op, date_trunc('hour', ts) AS hour, count(*)::BIGINT AS commands,
       avg((reason IS NOT NULL)::INT)::DOUBLE AS rejected_share
FROM reasons
GROUP BY ALL
