WITH timed AS (
    SELECT DISTINCT
        file_id,
        missed_interval_s * 1000000 AS interval_us,
        greatest(epoch_us(arrived_at), epoch_us(modified_at) + missed_age_s * 1000000 + 1) AS due_us,
        make_timestamp((due_us + interval_us - 1) // interval_us * interval_us) AS scan_at,
        e.event_at AS notified_at
    FROM spool_files AS f
    JOIN agents USING (agent_id)
    ASOF LEFT JOIN (SELECT * FROM watch_events WHERE op IN ('close_write', 'moved_to')) AS e
        ON f.agent_id = e.agent_id AND f.path = e.path AND f.arrived_at <= e.event_at
    WHERE kind = 'file'
        AND modified_at IS NOT NULL
        AND (len(extensions) = 0 OR list_contains(extensions, regexp_extract(f.path, '\.[^./]*\z')))
)
SELECT file_id, least(notified_at, scan_at) AS entered_at, coalesce(scan_at < notified_at, true) AS missed
FROM timed
