-- The files that are pages, with their slot and, if they are readable, the elements of their list.
SELECT * FROM (
    SELECT page_path, landed_at, split_part(page_path, '/', 1) AS feed,
        try_strptime(regexp_extract(page_path, '(?:^|/)(\d{4}-\d\d-\d\dT\d\d-\d\d)\.json$', 1), '%Y-%m-%dT%H-%M')
            AS slot,
        CASE WHEN json_type(document, '$."@graph"') = 'ARRAY' THEN json_extract(document, '$."@graph"[*]') END AS graph
    FROM (SELECT *, CASE WHEN json_valid(page_json) THEN page_json END AS document FROM timetable_pages)
)
WHERE slot IS NOT NULL
