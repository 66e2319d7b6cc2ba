"""Builders for small test tables and landing zone files. All stops, trains and reports are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railcast import schemas
from railcast.sources.dataset import TABLE_SCHEMAS
from railcast.sources.records import DEFAULT_PREFIXES as URI

BASE_DATE = datetime(2024, 10, 7)


def make_timestamp(time_of_day: str, day_offset: int = 0) -> datetime:
    """Return ``time_of_day`` (e.g. ``07:40`` or ``07:40:30``), ``day_offset`` days after ``BASE_DATE``, a Monday."""
    return datetime.fromisoformat(f"{BASE_DATE:%Y-%m-%d}T{time_of_day}") + timedelta(
        days=day_offset
    )


def connection(
    origin: str, destination: str, leaves: datetime, route="XP1", delay=0.0, **changes
) -> dict:
    arrival_time = changes.pop("arrivaltime", leaves + timedelta(minutes=5))
    return {
        "id": f"{origin}/{leaves:%Y%m%d%H%M%S}/{route}",
        "departurestop": origin,
        "departuretime": leaves,
        "departuredate": f"{leaves:%Y%m%d}",
        "departuredelay": float(delay),
        "arrivalstop": destination,
        "arrivaltime": arrival_time,
        "arrivaldate": f"{arrival_time:%Y%m%d}",
        "arrivaldelay": float(delay),
        "route": route,
        "trip": f"{route}-trip",
        "load_seq": 0,
    } | changes


def make_train_run(stops: str, first_departure: datetime, route="XP1") -> list[dict]:
    """Build connections between consecutive one-letter ``stops``, departing ten minutes apart."""
    legs = enumerate(zip(stops, stops[1:]))
    return [
        connection(
            origin, destination, first_departure + timedelta(minutes=10 * n), route
        )
        for n, (origin, destination) in legs
    ]


def station(stop: str, name: str | None = None, **changes) -> dict:
    return {
        "id": stop,
        "stationname": name or stop,
        "country": "1",
        "longitude": 4.5,
        "latitude": 50.0,
    } | changes


def report(about: dict, occupancy="high", **changes) -> dict:
    return {
        "querytime": about["departuretime"] + timedelta(minutes=1),
        "connectionid": about["id"],
        "stationfrom": about["departurestop"],
        "stationto": about["arrivalstop"],
        "traveldate": about["departuredate"],
        "vehicle": about["route"],
        "occupancy": occupancy,
        "useragent": "app/1",
    } | changes


def create_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def create_connections_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return create_df(spark, rows, schemas.SEQUENCED_CONNECTION_SCHEMA)


def create_stations_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return create_df(spark, rows, schemas.STATION_SCHEMA)


def create_reports_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return create_df(spark, rows, schemas.REPORT_SCHEMA)


def page_entry(row: dict) -> dict:
    return {
        "@id": URI.connection + row["id"],
        "departureStop": URI.station + row["departurestop"],
        "departureTime": f"{row['departuretime'].isoformat()}Z",
        "departureDelay": row["departuredelay"],
        "arrivalStop": URI.station + row["arrivalstop"],
        "arrivalTime": f"{row['arrivaltime'].isoformat()}+01:00",
        "arrivalDelay": str(row["arrivaldelay"]),
        "gtfs:route": URI.vehicle + row["route"],
        "gtfs:trip": URI.trip + row["trip"],
    }


def station_entry(row: dict) -> dict:
    return {
        "@id": URI.station + row["id"],
        "name": row["stationname"],
        "country": f"{URI.country}{row['country']}/",
        "longitude": str(row["longitude"]),
        "latitude": row["latitude"],
    }


def log_line(row: dict, **post_changes) -> str:
    post = {
        "connection": f"{URI.connection}00{row['connectionid']}",
        "from": URI.station + row["stationfrom"],
        "to": URI.station + row["stationto"] if row["stationto"] else None,
        "date": row["traveldate"],
        "vehicle": URI.vehicle + row["vehicle"],
        "occupancy": URI.occupancy + row["occupancy"],
    } | post_changes
    return json.dumps(
        {
            "querytime": row["querytime"].isoformat(),
            "post": post,
            "user_agent": row["useragent"],
        }
    )


def make_jsonld_document(*entries) -> str:
    return json.dumps({"@context": {}, "@graph": entries}, indent=2)


def make_connections_page(*rows: dict) -> str:
    return make_jsonld_document(*map(page_entry, rows))


def page_path(page_time: datetime, feed="north") -> str:
    return f"{feed}/connections/{page_time:%Y-%m-%dT%H-%M}.json"


def land(folder: Path, files: dict[str, str]) -> str:
    """Write files under a landing directory and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a Parquet dataset and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)
