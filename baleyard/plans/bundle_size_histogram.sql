SELECT
    CASE kind WHEN 'index' THEN 'index1' ELSE datatype END AS datatype,
    count(*) FILTER (stored_bytes <= 1e2) AS le_1e2,
    count(*) FILTER (stored_bytes <= 1e3) AS le_1e3,
    count(*) FILTER (stored_bytes <= 1e4) AS le_1e4,
    count(*) FILTER (stored_bytes <= 1e5) AS le_1e5,
    count(*) FILTER (stored_bytes <= 1e6) AS le_1e6,
    count(*) FILTER (stored_bytes <= 1e7) AS le_1e7,
    count(*) FILTER (stored_bytes <= 1e8) AS le_1e8,
    count(*) AS n_objects,
    sum(stored_bytes)::BIGINT AS sum_bytes
FROM archive_objects JOIN ($archive_catalog) USING (object_id)
WHERE kind <> 'other'
GROUP BY 1
