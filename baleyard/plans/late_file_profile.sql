WITH days AS (
    SELECT
        experiment,
        datatype,
        (arrived_at::DATE - file_date)::INTEGER AS days_late,
        count(*) AS n_files,
        count(DISTINCT agent_id) AS n_agents,
        sum(size)::BIGINT AS total_bytes
    FROM (SELECT DISTINCT * FROM spool_files)
    JOIN ($file_admission) USING (file_id)
    JOIN agents USING (agent_id)
    WHERE admitted
    GROUP BY ALL
)
SELECT
    *,
    sum(n_files) OVER (PARTITION BY experiment, datatype ORDER BY days_late)
        / sum(n_files) OVER (PARTITION BY experiment, datatype) AS arrived_share
FROM days
