WITH period AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, max(landed_at)) AS period_end FROM timetable_pages
), slots AS (
    SELECT unnest(range(period_end - INTERVAL 1 MONTH, period_end, INTERVAL 10 MINUTE)) AS slot FROM period
)
SELECT feed, slot, strftime(slot, '%Y-%m-%dT%H-%M.json') AS page_name,
    strftime(slot, '%Y-%m-%dT%H%%3A%M') AS request_key
FROM (SELECT DISTINCT split_part(page_path, '/', 1) AS feed FROM timetable_pages), slots
