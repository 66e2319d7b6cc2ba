SELECT * FROM refetched_lines
