-- uses: valid_entries
SELECT page_path, slot, landed_at, position, field['id'] AS id,
    field['departurestop'] AS departurestop,
    try_cast(field['departuretime'] AS TIMESTAMP) AS departuretime,
    strftime(departuretime, '%Y%m%d') AS departuredate,
    try_cast(field['departuredelay'] AS DOUBLE) AS departuredelay,
    field['arrivalstop'] AS arrivalstop,
    try_cast(field['arrivaltime'] AS TIMESTAMP) AS arrivaltime,
    strftime(arrivaltime, '%Y%m%d') AS arrivaldate,
    try_cast(field['arrivaldelay'] AS DOUBLE) AS arrivaldelay,
    field['route'] AS route, field['trip'] AS trip
FROM valid_entries JOIN timetable_files ON origin = page_path
WHERE table_name = 'connection'
