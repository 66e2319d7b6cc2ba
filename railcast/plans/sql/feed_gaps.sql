-- uses: timetable_files
WITH expected AS (
    SELECT unnest(generate_series(min(slot), max(slot), INTERVAL 10 MINUTE)) AS slot FROM timetable_files
), outages AS (
    SELECT feed, slot, count(page_path) > 0 AS has_page,
        slot - row_number() OVER (PARTITION BY feed ORDER BY slot) * INTERVAL 10 MINUTE AS stretch
    FROM (SELECT * FROM (SELECT DISTINCT feed FROM timetable_files), expected)
    LEFT JOIN timetable_files USING (feed, slot)
    GROUP BY feed, slot
    HAVING count(graph) = 0
)
SELECT feed, min(slot) AS first_slot, max(slot) AS last_slot, count(*) AS n_slots,
    count(*) FILTER (has_page) AS n_unreadable
FROM outages
GROUP BY feed, stretch
