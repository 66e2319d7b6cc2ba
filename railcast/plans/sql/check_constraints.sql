-- uses: valid_entries
SELECT table_name, '*' AS column_name, 'unreadable' AS rule, count(*) AS n
FROM landed_entries WHERE position IS NULL GROUP BY ALL
UNION ALL
SELECT table_name, column_name, rule, count(*) FROM landed_fields WHERE rule IS NOT NULL GROUP BY ALL
UNION ALL
SELECT table_name, 'id', 'repeated_key', count(field['id']) - count(DISTINCT field['id']) AS repeats
FROM valid_entries GROUP BY ALL HAVING repeats > 0
