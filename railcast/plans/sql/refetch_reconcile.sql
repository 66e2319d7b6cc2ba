-- nests: reloaded_rows, loaded_rows
SELECT table_name, vehicle, traveldate,
    sum(greatest(coalesce(later.n, 0) - coalesce(earlier.n, 0), 0))::BIGINT AS n_added,
    sum(greatest(coalesce(earlier.n, 0) - coalesce(later.n, 0), 0))::BIGINT AS n_removed,
    coalesce(sum(later.n), 0)::BIGINT AS n_rows
FROM loaded_rows AS earlier FULL JOIN reloaded_rows AS later USING (table_name, vehicle, traveldate, content)
GROUP BY ALL
HAVING n_added + n_removed > 0
