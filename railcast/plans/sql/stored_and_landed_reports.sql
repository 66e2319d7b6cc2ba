-- uses: load_reports
SELECT * FROM main.crowding_reports UNION ALL SELECT * FROM load_reports
