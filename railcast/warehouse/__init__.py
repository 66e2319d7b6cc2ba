"""The connection, station, report and hop tables, and the jobs that load and maintain them."""
