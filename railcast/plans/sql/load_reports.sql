-- uses: valid_entries
SELECT field['querytime']::TIMESTAMP AS querytime, field['connectionid'] AS connectionid,
    field['stationfrom'] AS stationfrom, field['stationto'] AS stationto, field['traveldate'] AS traveldate,
    field['vehicle'] AS vehicle, field['occupancy'] AS occupancy, field['useragent'] AS useragent
FROM valid_entries
WHERE table_name = 'occupancy'
