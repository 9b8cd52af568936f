WITH objects AS (
    SELECT * FROM archive_objects JOIN ($archive_catalog) USING (object_id) WHERE kind <> 'other'
)
SELECT object_id, bucket, kind, data_object, created_at + INTERVAL 1 HOUR AS due_at
FROM objects AS own
WHERE NOT EXISTS (
    SELECT 1
    FROM objects AS other
    WHERE other.bucket = own.bucket AND other.data_object = own.data_object AND other.kind <> own.kind
        AND abs(epoch_us(other.created_at) - epoch_us(own.created_at)) <= 3600000000
)
