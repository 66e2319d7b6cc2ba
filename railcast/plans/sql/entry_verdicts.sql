-- uses: valid_entries
-- Every page entry, log line and unreadable page. Only valid ones have an id.
SELECT if(table_name = 'connection', 'page', 'line') AS source, origin,
    if(source = 'page', coalesce(entry.position - 1, -1), -1)::INT AS position,
    coalesce(field['id'], field['connectionid']) AS id,
    coalesce(field['departurestop'], field['stationfrom']) AS stop,
    coalesce(field['departuretime'], field['querytime'])::TIMESTAMP AS event_time
FROM landed_entries AS entry LEFT JOIN valid_entries USING (table_name, origin, position)
WHERE table_name <> 'station'
