WITH newest AS (
    SELECT *, max(arrived_at) OVER () AS scan_at
    FROM spool_files
    QUALIFY row_number() OVER (PARTITION BY agent_id, path ORDER BY arrived_at DESC, file_id DESC) = 1
)
SELECT file_id, agent_id, path, scan_at, (epoch_us(scan_at) - epoch_us(modified_at)) // 1000000 AS age_s
FROM newest AS f
JOIN agents USING (agent_id)
JOIN ($file_admission) USING (file_id)
ANTI JOIN ($pending_notifications) USING (agent_id, path)
WHERE watched
    AND kind = 'file'
    AND epoch_us(scan_at) - epoch_us(modified_at) > missed_age_s * 1000000
    AND NOT EXISTS (
        SELECT 1
        FROM watch_events AS e
        WHERE e.op = 'ack' AND e.agent_id = f.agent_id AND e.path = f.path AND e.event_at >= f.arrived_at
    )
