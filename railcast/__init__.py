"""Timetable loading, rail analytics and crowding and delay prediction on Apache Spark."""

__version__ = "0.1.0"
