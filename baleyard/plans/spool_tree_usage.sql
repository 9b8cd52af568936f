WITH newest AS (
    SELECT *, string_split(clean_path, '/') AS segments
    FROM spool_files JOIN ($file_admission) USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY agent_id, clean_path ORDER BY arrived_at DESC, file_id DESC) = 1
),
below AS (
    SELECT *, unnest(range(len(segments) - 1))::INTEGER AS depth
    FROM newest
    WHERE kind = 'file' AND starts_with(clean_path, '/')
)
SELECT
    agent_id,
    concat('/', array_to_string(segments[2:depth + 1], '/')) AS directory,
    depth,
    count(*) AS n_files,
    coalesce(sum(size), 0)::BIGINT AS total_bytes,
    min(modified_at) AS oldest,
    coalesce(sum(size) FILTER (NOT admitted), 0)::BIGINT AS stranded_bytes
FROM below
GROUP BY ALL
