-- Per arrival day (UTC): commands counted once per seq, late arrivals behind an earlier seq, largest lateness in whole seconds.
WITH c AS (
    SELECT seq, first(ts) AS ts FROM ticket_commands GROUP BY seq
), p AS (
    SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM c
)
SELECT timezone('UTC', ts)::DATE AS day, count(*)::BIGINT AS commands,
       count(*) FILTER (WHERE ts < prior)::BIGINT AS late,
       coalesce(max(CASE WHEN ts < prior THEN (epoch_us(prior) - epoch_us(ts)) // 1000000 END), 0)::BIGINT AS max_lateness_seconds
FROM p
GROUP BY 1
