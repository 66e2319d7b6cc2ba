-- uses: newest_pages as timetable_pages, refetched_log as feedback_lines, loaded_rows
SELECT * FROM loaded_rows
