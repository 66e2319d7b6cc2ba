-- uses: newest_pages as timetable_pages, newest_lines as feedback_lines, entry_verdicts
SELECT * FROM entry_verdicts
