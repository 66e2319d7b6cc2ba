"""Table schemas and join keys.

A *connection* is one train moving from a stop to the next. A *run* is all connections of one route on one
date. A *stop call* is one stop of a run, and a *boarding* is a stop call as identified in a passenger report.
A *hop* records the number of stops between a boarding and another stop of the same run.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIME = TimestampNTZType()
NUMBER = DoubleType()

MAX_TEXT_LENGTH = 255


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


CONNECTION_SCHEMA = _build_schema(
    id=TEXT,
    departurestop=TEXT,
    departuretime=TIME,
    departuredate=TEXT,
    departuredelay=NUMBER,
    arrivalstop=TEXT,
    arrivaltime=TIME,
    arrivaldate=TEXT,
    arrivaldelay=NUMBER,
    route=TEXT,
    trip=TEXT,
)
SEQUENCED_CONNECTION_SCHEMA = StructType(
    [*CONNECTION_SCHEMA, StructField("load_seq", LongType())]
)
STATION_SCHEMA = _build_schema(
    id=TEXT, stationname=TEXT, country=TEXT, longitude=NUMBER, latitude=NUMBER
)
REPORT_SCHEMA = _build_schema(
    querytime=TIME,
    connectionid=TEXT,
    stationfrom=TEXT,
    stationto=TEXT,
    traveldate=TEXT,
    vehicle=TEXT,
    occupancy=TEXT,
    useragent=TEXT,
)
HOP_SCHEMA = _build_schema(
    stationfrom=TEXT,
    stationto=TEXT,
    vehicle=TEXT,
    traveldate=TEXT,
    distance=IntegerType(),
)

PAGE_SCHEMA = _build_schema(page_path=TEXT, landed_at=TIME, page_json=TEXT)
STATION_DOCUMENT_SCHEMA = _build_schema(document_path=TEXT, document_json=TEXT)
LOG_LINE_SCHEMA = _build_schema(line_no=LongType(), line_json=TEXT)

RUN_KEY = ["route", "departuredate"]
RUN_ORDER = ["departuretime", "id"]
STOP_CALL_KEY = ["departurestop", "route", "departuredate"]
BOARDING_KEY = ["stationfrom", "vehicle", "traveldate"]

STOP_CALL_TO_BOARDING = dict(zip(STOP_CALL_KEY, BOARDING_KEY))
BOARDING_TO_STOP_CALL = dict(zip(BOARDING_KEY, STOP_CALL_KEY))
