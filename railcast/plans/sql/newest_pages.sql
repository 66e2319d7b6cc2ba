-- Each page's refetched text if that is readable, or else its first.
WITH readable AS (
    SELECT * FROM refetched_pages
    WHERE json_type(CASE WHEN json_valid(page_json) THEN page_json END, '$."@graph"') = 'ARRAY'
)
SELECT * FROM readable UNION ALL SELECT * FROM main.timetable_pages ANTI JOIN readable USING (page_path)
