-- uses: all_profiles, delay_classes
SELECT leg.id, departurestop, departuretime, departuredate, departuredelay,
    arrivalstop, arrivaltime, arrivaldate, arrivaldelay, route, trip,
    month(departuretime)::INT AS month, day(departuretime)::INT AS day, dayofweek(departuretime)::INT AS dow,
    hour(departuretime)::INT AS hour, minute(time_bucket(INTERVAL 15 MINUTE, departuretime))::INT AS quarter,
    (SELECT stationname FROM rail_stations AS listed WHERE listed.id = departurestop) AS departurename,
    (SELECT stationname FROM rail_stations AS listed WHERE listed.id = arrivalstop) AS arrivalname,
    array_to_string(regexp_extract_all(route, '[A-Z]'), '') AS traintype,
    absolute_freqs, weighted_freqs, weighted_positive_freqs, distance,
    weighted_freqs * if(hour < 12, 1, -1) AS am_weighted_freqs,
    (hour < 12)::INT AS before_noon,
    (isodow(departuretime) <= 5 AND hour IN (7, 8, 9, 10))::INT AS morning_commute,
    (isodow(departuretime) <= 5 AND hour IN (16, 17, 18, 19))::INT AS evening_commute,
    delay_category
FROM rail_connections AS leg
JOIN all_profiles ON (stationfrom, vehicle, traveldate) = (departurestop, route, departuredate)
JOIN delay_classes USING (departuredelay)
