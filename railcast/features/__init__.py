"""Feature engineering: build model input tables from the timetable, stations and reports."""
