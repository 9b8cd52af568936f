WITH objects AS (SELECT * FROM archive_objects JOIN ($archive_catalog) USING (object_id))
SELECT
    bucket,
    data_object,
    d.object_id AS data_id,
    i.object_id AS index_id,
    CASE
        WHEN d.object_id IS NULL THEN 'missing_data'
        WHEN i.object_id IS NULL THEN 'missing_index'
        ELSE 'paired'
    END AS status,
    epoch_us(i.created_at) - epoch_us(d.created_at) AS index_delay_us
FROM (SELECT * FROM objects WHERE kind = 'data') AS d
FULL JOIN (SELECT * FROM objects WHERE kind = 'index') AS i USING (bucket, data_object)
