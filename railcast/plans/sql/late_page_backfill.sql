-- uses: page_entries
SELECT * EXCLUDE (page_path, slot, landed_at, position), page_path
FROM page_entries
WHERE id NOT IN (SELECT id FROM rail_connections)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY slot, page_path, position) = 1
    AND max(slot) OVER (PARTITION BY id) < (SELECT max(departuretime) FROM rail_connections)
