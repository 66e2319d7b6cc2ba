-- uses: timetable_files
-- Every entry and line of the landed files. An unreadable text is a row without a position.
WITH texts AS (
    SELECT 'connection' AS table_name, page_path AS origin, graph FROM timetable_files
    UNION ALL
    SELECT 'station', document_path,
        CASE WHEN json_type(document, '$."@graph"') = 'ARRAY' THEN json_extract(document, '$."@graph"[*]') END
    FROM (SELECT *, CASE WHEN json_valid(document_json) THEN document_json END AS document FROM station_documents)
    UNION ALL
    SELECT 'occupancy', line_no::VARCHAR, CASE WHEN json_type(line) = 'OBJECT' THEN [line::JSON] END
    FROM (SELECT *, CASE WHEN json_valid(line_json) THEN line_json END AS line FROM feedback_lines)
)
SELECT table_name, origin, generate_subscripts(graph, 1) AS position, unnest(graph) AS entry FROM texts
UNION ALL
SELECT table_name, origin, NULL, NULL FROM texts WHERE graph IS NULL
