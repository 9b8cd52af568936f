WITH matched AS (
    SELECT
        launch_id,
        regexp_extract(
            node_name, '\A([a-z]+[0-9])\.([a-z]{3}[0-9]{2})(?:\.[a-z0-9-]+){2}\z', ['machine', 'site']
        ) AS dotted,
        regexp_extract(
            node_name,
            '\A(?:([a-z0-9-]+)-)?([a-z]+[0-9])-([a-z]{3}[0-9]{2})\.([a-z0-9-]+)(?:\.[a-z0-9-]+){2}\z',
            ['prefix', 'machine', 'site', 'project']
        ) AS hyphenated
    FROM launches
)
SELECT
    launch_id,
    CASE WHEN dotted.site <> '' THEN 'v1' WHEN hyphenated.site <> '' THEN 'v2' ELSE 'invalid' END AS scheme,
    nullif(dotted.machine || hyphenated.machine, '') AS machine,
    nullif(dotted.site || hyphenated.site, '') AS site,
    nullif(hyphenated.prefix, '') AS prefix,
    nullif(hyphenated.project, '') AS project
FROM matched
