SELECT
    agent_id,
    path,
    event_at AS notified_at,
    (
        SELECT count(DISTINCT e.event_id)
        FROM watch_events AS e
        WHERE e.agent_id = n.agent_id AND e.path = n.path AND e.op IN ('close_write', 'moved_to')
            AND (e.event_at, e.event_id) > (n.event_at, n.event_id)
    ) AS n_suppressed,
    (SELECT epoch_us(max(event_at)) FROM watch_events) - epoch_us(event_at)
        > (age_max_s + 3600) * 1000000 AS stuck
FROM ($stream_file_notifications) AS n JOIN agents USING (agent_id)
WHERE NOT EXISTS (
    SELECT 1
    FROM watch_events AS e
    WHERE e.agent_id = n.agent_id AND (e.op = 'restart' OR (e.op = 'ack' AND e.path = n.path))
        AND (e.event_at, e.event_id) > (n.event_at, n.event_id)
)
