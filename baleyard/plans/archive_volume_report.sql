WITH texts AS (
    SELECT object_id, count(*) AS line_count, sum(strlen(line) + 1) - 1 AS byte_count
    FROM archive_lines
    GROUP BY object_id
)
SELECT
    (3 - grouping(experiment) - grouping(datatype) - grouping(file_date))::INTEGER AS level,
    experiment,
    datatype,
    file_date,
    count(*) AS n_objects,
    sum(coalesce(line_count, 0))::BIGINT AS n_lines,
    count(DISTINCT (machine, site)) AS n_nodes,
    sum(coalesce(byte_count, 0))::BIGINT AS text_bytes,
    sum(stored_bytes)::BIGINT AS stored_bytes,
    sum(coalesce(byte_count, 0)) / nullif(sum(stored_bytes), 0) AS compression
FROM archive_objects JOIN ($archive_catalog) USING (object_id) LEFT JOIN texts USING (object_id)
WHERE kind = 'data'
GROUP BY ROLLUP (experiment, datatype, file_date)
HAVING count(*) > 0
