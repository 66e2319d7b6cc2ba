-- uses: landed_fields
SELECT table_name, origin, position, map_from_entries(list((column_name, value))) AS field
FROM landed_fields
GROUP BY ALL
HAVING count(rule) = 0
