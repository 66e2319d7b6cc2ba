-- uses: landed_entries
-- One row per entry and column, with its cleaned text and the rule that it breaks, if any.
WITH layout (table_name, column_name, path, kind, prefix, fallback) AS (VALUES
    ('connection', 'id', '/@id', 'text', 'http://rail.example/connections/', NULL),
    ('connection', 'departurestop', '/departureStop', 'text', 'http://rail.example/stations/', NULL),
    ('connection', 'departuretime', '/departureTime', 'time', '', NULL),
    ('connection', 'departuredelay', '/departureDelay', 'number', '', '0'),
    ('connection', 'arrivalstop', '/arrivalStop', 'text', 'http://rail.example/stations/', NULL),
    ('connection', 'arrivaltime', '/arrivalTime', 'time', '', NULL),
    ('connection', 'arrivaldelay', '/arrivalDelay', 'number', '', '0'),
    ('connection', 'route', '/gtfs:route', 'text', 'http://rail.example/vehicle/', NULL),
    ('connection', 'trip', '/gtfs:trip', 'text', 'http://rail.example/trips/', NULL),
    ('station', 'id', '/@id', 'text', 'http://rail.example/stations/', NULL),
    ('station', 'stationname', '/name', 'text', '', NULL),
    ('station', 'country', '/country', 'text', 'http://places.example/', NULL),
    ('station', 'longitude', '/longitude', 'number', '', NULL),
    ('station', 'latitude', '/latitude', 'number', '', NULL),
    ('occupancy', 'querytime', '/querytime', 'time', '', NULL),
    ('occupancy', 'connectionid', '/post/connection', 'text', 'http://rail.example/connections/', NULL),
    ('occupancy', 'stationfrom', '/post/from', 'text', 'http://rail.example/stations/', NULL),
    ('occupancy', 'stationto', '/post/to', 'text', 'http://rail.example/stations/', ''),
    ('occupancy', 'traveldate', '/post/date', 'text', '', NULL),
    ('occupancy', 'vehicle', '/post/vehicle', 'text', 'http://rail.example/vehicle/', NULL),
    ('occupancy', 'occupancy', '/post/occupancy', 'text', 'http://api.rail.example/terms/', NULL),
    ('occupancy', 'useragent', '/user_agent', 'text', '', NULL)
), given AS (
    SELECT table_name, origin, position, column_name, kind,
        coalesce(replace(json_extract_string(entry, path), prefix, ''), fallback) AS text
    FROM landed_entries JOIN layout USING (table_name)
    WHERE position IS NOT NULL
), cleaned AS (
    SELECT *, CASE
        WHEN column_name = 'stationname' THEN replace(text, '''', ' ')
        WHEN column_name = 'country' THEN replace(text, '/', '')
        WHEN column_name = 'connectionid' THEN ltrim(text, '0')
        WHEN kind = 'time' THEN regexp_replace(text, '(Z|[+-]\d\d:\d\d)$', '')
        ELSE text END AS value
    FROM given
)
SELECT table_name, origin, position, column_name, value, CASE
    WHEN value IS NULL THEN 'missing'
    WHEN kind = 'text' AND length(value) > 255 THEN 'too_long'
    WHEN kind = 'number' AND NOT regexp_full_match(value, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') THEN 'malformed'
    WHEN kind = 'time' AND (try_cast(value AS TIMESTAMP) IS NULL
        OR NOT regexp_full_match(value, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')) THEN 'malformed'
    END AS rule
FROM cleaned
