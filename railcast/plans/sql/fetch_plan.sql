-- uses: slot_grid
SELECT * FROM slot_grid WHERE feed || '/connections/' || page_name NOT IN (SELECT page_path FROM timetable_pages)
