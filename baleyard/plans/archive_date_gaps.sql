WITH objects AS (
    SELECT * FROM archive_objects JOIN ($archive_catalog) USING (object_id) WHERE kind = 'data'
),
gaps AS (
    SELECT
        bucket, experiment, datatype, machine, site,
        file_date + 1 AS gap_start,
        lead(file_date) OVER (
            PARTITION BY bucket, experiment, datatype, machine, site ORDER BY file_date
        ) - 1 AS gap_end
    FROM objects
)
SELECT
    *,
    (gap_end - gap_start + 1)::INTEGER AS n_days,
    (
        SELECT count(*)
        FROM objects AS o
        WHERE o.bucket = gaps.bucket AND o.experiment = gaps.experiment AND o.datatype = gaps.datatype
            AND o.file_date BETWEEN gap_start AND gap_end
    ) AS n_other_objects
FROM gaps
WHERE gap_start <= gap_end
