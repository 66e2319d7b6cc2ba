SELECT * FROM main.rail_connections
QUALIFY row_number() OVER (
    PARTITION BY departurestop, departuretime, arrivalstop, arrivaltime ORDER BY load_seq DESC, id DESC
) = 1
