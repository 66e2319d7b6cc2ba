-- uses: page_entries
SELECT slot, page_path, (position - 1)::INT AS position, * EXCLUDE (page_path, slot, landed_at, position)
FROM page_entries
WHERE slot >= (SELECT coalesce(max(departuretime), '-infinity') FROM rail_connections)
