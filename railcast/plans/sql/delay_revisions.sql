-- uses: page_entries
SELECT id, len(delays) AS n_copies, delays[1] AS first_delay, delays[-1] AS last_delay,
    len([1 FOR i IN range(1, len(delays)) IF delays[i] <> delays[i + 1]]) AS n_changes,
    (first_delay = 0, first_delay > 300) <> (last_delay = 0, last_delay > 300) AS class_changed
FROM (SELECT id, list(departuredelay ORDER BY slot, page_path, position) AS delays FROM page_entries GROUP BY id)
WHERE list_unique(delays) > 1
