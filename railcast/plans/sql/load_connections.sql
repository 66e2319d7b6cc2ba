-- uses: page_entries
SELECT * EXCLUDE (page_path, slot, landed_at, position)
FROM page_entries
QUALIFY row_number() OVER (PARTITION BY id ORDER BY slot, page_path, position) = 1
