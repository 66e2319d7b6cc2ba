-- uses: page_entries
SELECT * EXCLUDE (load_seq), false AS is_new FROM main.rail_connections
UNION ALL
SELECT * EXCLUDE (page_path, slot, landed_at, position), true
FROM page_entries
WHERE slot >= (SELECT coalesce(max(departuretime), '-infinity') FROM main.rail_connections)
    AND id NOT IN (SELECT id FROM main.rail_connections)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY slot, page_path, position) = 1
