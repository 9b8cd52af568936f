WITH RECURSIVE entries AS (
    SELECT DISTINCT
        file_id, path, kind, size, size_max, extensions,
        concat_ws('/', spool_root, experiment, datatype) AS folder
    FROM spool_files JOIN agents USING (agent_id)
),
-- Takes one segment at a time from the front of each path and data folder.
cleaning (original, segments, kept) AS (
    SELECT original, string_split(original, '/'), []::VARCHAR[]
    FROM (SELECT DISTINCT unnest([path, folder]) AS original FROM entries)
    UNION ALL
    SELECT
        original,
        segments[2:],
        CASE
            WHEN segments[1] IN ('', '.') THEN kept
            WHEN segments[1] = '..' AND kept[-1] <> '..' THEN array_pop_back(kept)
            WHEN segments[1] = '..' AND starts_with(original, '/') THEN kept
            ELSE list_append(kept, segments[1])
        END
    FROM cleaning
    WHERE len(segments) > 0
),
cleaned AS (
    SELECT
        original,
        coalesce(
            nullif(concat(regexp_extract(original, '\A/'), array_to_string(kept, '/')), ''), '.'
        ) AS clean
    FROM cleaning
    WHERE len(segments) = 0
),
located AS (
    SELECT entries.*, p.clean AS clean_path, f.clean AS data_dir, substr(p.clean, len(f.clean) + 1) AS below
    FROM entries JOIN cleaned AS p ON p.original = path JOIN cleaned AS f ON f.original = folder
),
judged AS (
    SELECT
        file_id,
        clean_path,
        len(extensions) = 0 OR list_contains(extensions, regexp_extract(path, '\.[^./]*\z')) AS watched,
        try_strptime(substr(below, 2, 10), '%Y/%m/%d')::DATE AS path_date,
        CASE
            WHEN NOT starts_with(clean_path, data_dir) THEN 'not_in_data_dir'
            WHEN clean_path = data_dir THEN 'too_short'
            WHEN regexp_matches(clean_path, '[^a-zA-Z0-9/:._-]') THEN 'invalid_chars'
            WHEN contains(clean_path, '..') THEN 'dot_dot'
            WHEN NOT regexp_full_match(below, '/20\d\d/\d\d/\d\d/[^/]*') THEN 'date_dir'
            WHEN substr(below, 13, 1) = '.' THEN 'dot_file'
            WHEN kind IS NULL OR size IS NULL THEN 'vanished'
            WHEN kind <> 'file' THEN 'not_regular'
            WHEN size < 1 THEN 'empty'
            WHEN size > size_max THEN 'too_big'
            WHEN path_date IS NULL THEN 'bad_date'
        END AS reason
    FROM located
)
SELECT
    file_id,
    clean_path,
    watched,
    reason,
    watched AND reason IS NULL AS admitted,
    CASE WHEN admitted THEN path_date END AS file_date
FROM judged
