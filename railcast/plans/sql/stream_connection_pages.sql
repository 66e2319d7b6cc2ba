-- uses: page_entries
SELECT page_path, slot, count(*) AS n_connections, count(DISTINCT id) AS n_ids,
    max(departuretime) AS last_departure, sum(departuredelay) AS total_delay
FROM page_entries
GROUP BY ALL
