WITH lives AS (
    SELECT
        *,
        count(*) FILTER (op = 'restart') OVER (PARTITION BY agent_id ORDER BY event_at, event_id) AS life
    FROM (SELECT DISTINCT * FROM watch_events) JOIN agents USING (agent_id)
)
SELECT event_id, agent_id, path, event_at
FROM lives
WHERE path IS NOT NULL
    AND op IN ('close_write', 'moved_to', 'ack')
    AND (len(extensions) = 0 OR list_contains(extensions, regexp_extract(path, '\.[^./]*\z')))
QUALIFY op <> 'ack'
    AND lag(op, 1, 'ack') OVER (PARTITION BY agent_id, path, life ORDER BY event_at, event_id) = 'ack'
