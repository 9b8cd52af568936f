WITH matched AS (
    SELECT
        object_id,
        unnest(regexp_extract(
            name,
            '\A(autoload/v\d+)/(?:([a-z0-9_]+)/)?([a-z0-9_]+)/([a-z0-9_]+)/(\d{4}/\d\d/\d\d)/'
            || '(\d{8}T\d{6}\.\d{6}Z)-([a-z0-9_]+)-([a-z0-9_]+)-([a-z0-9_]+)-([a-z0-9_]+)'
            || '-(data|index1)\.jsonl\.gz\z',
            ['home', 'organization', 'experiment', 'folder', 'date_folder', 'stamp',
             'datatype', 'machine', 'site', 'experiment_again', 'suffix']
        ))
    FROM archive_objects
),
parsed AS (
    SELECT
        object_id,
        CASE
            WHEN folder = datatype AND suffix = 'data' THEN 'data'
            WHEN folder = 'index1' AND suffix = 'index1' THEN 'index'
        END AS kind,
        home,
        nullif(organization, '') AS organization,
        experiment,
        datatype,
        try_strptime(date_folder, '%Y/%m/%d')::DATE AS file_date,
        try_strptime(stamp, '%Y%m%dT%H%M%S.%fZ') AS opened_at,
        machine,
        site,
        concat_ws(
            '/', home, nullif(organization, ''), experiment, datatype, date_folder,
            concat_ws('-', stamp, datatype, machine, site, experiment, 'data.jsonl.gz')
        ) AS data_object
    FROM matched
    WHERE experiment = experiment_again
),
bundles AS (
    SELECT * FROM parsed WHERE kind IS NOT NULL AND file_date IS NOT NULL AND opened_at IS NOT NULL
)
SELECT object_id, coalesce(kind, 'other') AS kind, bundles.* EXCLUDE (object_id, kind)
FROM archive_objects LEFT JOIN bundles USING (object_id)
