SELECT * FROM refetched_lines UNION ALL SELECT * FROM main.feedback_lines ANTI JOIN refetched_lines USING (line_no)
