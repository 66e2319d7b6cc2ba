-- uses: page_entries
WITH stored AS (
    SELECT * EXCLUDE (load_seq) FROM rail_connections
), landed AS (
    SELECT * EXCLUDE (page_path, slot, landed_at, position) FROM page_entries
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY slot DESC, page_path DESC, position DESC) = 1
)
SELECT landed.*,
    CASE WHEN stored.id IS NULL THEN 'inserted' WHEN landed = stored THEN 'unchanged' ELSE 'updated' END AS outcome
FROM landed LEFT JOIN stored ON landed.id = stored.id
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN landed USING (id)
