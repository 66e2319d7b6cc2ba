"""Parse raw JSON text into typed rows and validate each row.

The ``validate_*`` functions work on files, streams and archive tables alike. They return one *validated* row per
entry, plus one per unreadable document or line. Besides the pass-through and cleaned columns, each row has

* ``position``: the entry's zero-based index in its list, or -1 for unreadable input;
* ``problems``: the rule violations as ``(column_name, rule)`` pairs, empty for a valid entry;
* ``raw``: the offending text, null for a valid entry.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    expr,
    from_json,
    isnull,
    transform,
    when,
)

from railcast.functions.clock import date_key
from railcast.functions.parsing import parse_number, parse_json_object, parse_time
from railcast.functions.slots import page_slot
from railcast.functions.text import (
    country_code,
    station_name,
    strip_prefix,
    trim_leading_zeros,
)
from railcast.schemas import MAX_TEXT_LENGTH

# Every leaf field is read as a string because feeds quote numbers inconsistently.
CONNECTION_ENTRY_SCHEMA = (
    "`@id`: string, departureStop: string, departureTime: string, departureDelay: string, "
    "arrivalStop: string, arrivalTime: string, arrivalDelay: string, `gtfs:route`: string, `gtfs:trip`: string"
)
STATION_ENTRY_SCHEMA = (
    "`@id`: string, name: string, country: string, longitude: string, latitude: string"
)
REPORT_ENTRY_SCHEMA = (
    "querytime: string, user_agent: string, "
    "post: struct<connection: string, `from`: string, `to`: string, date: string, vehicle: string, "
    "occupancy: string>"
)

# Sort columns that give the order in which a feed published its entries.
PUBLICATION_ORDER = ["slot", "page_path", "position"]


@dataclass(frozen=True)
class Prefixes:
    """The URI prefixes of the identifiers in a railway's feeds."""

    connection: str = "http://rail.example/connections/"
    station: str = "http://rail.example/stations/"
    vehicle: str = "http://rail.example/vehicle/"
    trip: str = "http://rail.example/trips/"
    country: str = "http://places.example/"
    occupancy: str = "http://api.rail.example/terms/"


DEFAULT_PREFIXES = Prefixes()


@dataclass(frozen=True)
class _FieldSpec:
    """Specification of one output column: its JSON path, its cleaned value, and a default if it is optional."""

    path: str
    value: Column
    is_text: bool = True
    default: str | float | None = None

    def loaded(self) -> Column:
        if self.default is None:
            return self.value
        return when(isnull(self.path), self.default).otherwise(self.value)

    def broken_rule(self, column: str) -> str:
        """Return a SQL expression for the rule that the loaded ``column`` violates, or NULL if it is valid."""
        missing_result = "'missing'" if self.default is None else "NULL"
        if self.is_text:
            value_check = f"WHEN length({column}) > {MAX_TEXT_LENGTH} THEN 'too_long'"
        else:
            value_check = f"WHEN {column} IS NULL THEN 'malformed'"
        return f"CASE WHEN {self.path} IS NULL THEN {missing_result} {value_check} END"


def _text_field(path: str, prefix: str = "", default: str | None = None) -> _FieldSpec:
    return _FieldSpec(path, strip_prefix(path, prefix), default=default)


def _time_field(path: str) -> _FieldSpec:
    return _FieldSpec(path, parse_time(path), is_text=False)


def _number_field(path: str, default: float | None = None) -> _FieldSpec:
    return _FieldSpec(path, parse_number(path), is_text=False, default=default)


def filter_page_files(files: DataFrame) -> DataFrame:
    """Add the ``slot`` parsed from ``page_path`` and drop files that have none."""
    return files.withColumn("slot", page_slot("page_path")).filter("slot IS NOT NULL")


def parse_graph_elements(text_col: str) -> Column:
    """Return the elements of a document's ``@graph`` array as JSON strings, or null if the document is unreadable."""
    return parse_json_object(text_col, "`@graph`: array<string>")["@graph"]


def validate_pages(
    pages: DataFrame, prefixes: Prefixes = DEFAULT_PREFIXES
) -> DataFrame:
    """Parse and validate connections from ``page_path`` and ``page_json``. Files that are not pages are ignored."""
    entries = _explode_graph_entries(
        filter_page_files(pages), "page_json", CONNECTION_ENTRY_SCHEMA
    )
    validated_df = _validate_entries(
        entries,
        id=_text_field("entry.`@id`", prefixes.connection),
        departurestop=_text_field("entry.departureStop", prefixes.station),
        departuretime=_time_field("entry.departureTime"),
        departuredelay=_number_field("entry.departureDelay", default=0.0),
        arrivalstop=_text_field("entry.arrivalStop", prefixes.station),
        arrivaltime=_time_field("entry.arrivalTime"),
        arrivaldelay=_number_field("entry.arrivalDelay", default=0.0),
        route=_text_field("entry.`gtfs:route`", prefixes.vehicle),
        trip=_text_field("entry.`gtfs:trip`", prefixes.trip),
    )
    return validated_df.withColumns(
        {
            "departuredate": date_key("departuretime"),
            "arrivaldate": date_key("arrivaltime"),
        }
    )


def validate_station_documents(
    documents: DataFrame, prefixes: Prefixes = DEFAULT_PREFIXES
) -> DataFrame:
    """Parse and validate stations from the ``document_json`` column."""
    return _validate_entries(
        _explode_graph_entries(documents, "document_json", STATION_ENTRY_SCHEMA),
        id=_text_field("entry.`@id`", prefixes.station),
        stationname=_FieldSpec("entry.name", station_name("entry.name")),
        country=_FieldSpec(
            "entry.country", country_code("entry.country", prefixes.country)
        ),
        longitude=_number_field("entry.longitude"),
        latitude=_number_field("entry.latitude"),
    )


def validate_log_lines(
    lines: DataFrame, prefixes: Prefixes = DEFAULT_PREFIXES
) -> DataFrame:
    """Parse and validate one report per line from the ``line_json`` column."""
    connection_path = "entry.post.connection"
    return _validate_entries(
        _parse_line_entries(lines, "line_json", REPORT_ENTRY_SCHEMA),
        querytime=_time_field("entry.querytime"),
        connectionid=_FieldSpec(
            connection_path,
            trim_leading_zeros(strip_prefix(connection_path, prefixes.connection)),
        ),
        stationfrom=_text_field("entry.post.`from`", prefixes.station),
        stationto=_text_field("entry.post.`to`", prefixes.station, default=""),
        traveldate=_text_field("entry.post.date"),
        vehicle=_text_field("entry.post.vehicle", prefixes.vehicle),
        occupancy=_text_field("entry.post.occupancy", prefixes.occupancy),
        useragent=_text_field("entry.user_agent"),
    )


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without ``problems`` and ``raw``."""
    return validated_df.filter("size(problems) = 0").drop("problems", "raw")


def filter_rejected(validated_df: DataFrame, origin_col: str) -> DataFrame:
    """Return the invalid rows in the quarantine schema: ``origin`` file, ``position``, ``problems`` and ``raw``."""
    return validated_df.filter("size(problems) > 0").selectExpr(
        f"{origin_col} AS origin", "position", "problems", "raw"
    )


def single_violation(column: str, rule: str) -> Column:
    """Build a ``problems`` array with a single violation."""
    return expr(f"array(named_struct('column_name', '{column}', 'rule', '{rule}'))")


def _explode_graph_entries(
    documents: DataFrame, text_col: str, schema: str
) -> DataFrame:
    """Return one row of ``position``, ``entry`` and ``raw`` per ``@graph`` element and per unreadable document."""
    typed_graph = parse_json_object(text_col, f"`@graph`: array<struct<{schema}>>")[
        "@graph"
    ]
    # A single non-object element makes the typed array null. Only then is the text re-parsed element by element.
    fallback_graph = transform(
        parse_graph_elements(text_col),
        lambda element: from_json(element, f"struct<{schema}>"),
    )
    return (
        documents.withColumn("_graph", coalesce(typed_graph, fallback_graph))
        .withColumn(
            "_unreadable_text",
            expr(f"IF(_graph IS NULL, coalesce({text_col}, ''), NULL)"),
        )
        .selectExpr("*", "posexplode_outer(_graph) AS (position, entry)")
        .filter("position IS NOT NULL OR _unreadable_text IS NOT NULL")
        .fillna({"position": -1})
        .withColumn("raw", expr("coalesce(_unreadable_text, to_json(entry))"))
        .drop(text_col, "_graph", "_unreadable_text")
    )


def _parse_line_entries(lines: DataFrame, text_col: str, schema: str) -> DataFrame:
    """Return one row of ``position``, ``entry`` and ``raw`` per line."""
    # The explode blocks predicate pushdown, which would repeat the JSON parsing in every filter on the parsed fields.
    parsed_df = lines.withColumn(
        "entry", explode(array(parse_json_object(text_col, schema)))
    )
    return parsed_df.withColumn(
        "position", expr("IF(entry IS NULL, -1, 0)")
    ).withColumnRenamed(text_col, "raw")


def _validate_entries(entries: DataFrame, **fields: _FieldSpec) -> DataFrame:
    rules = {column: field.broken_rule(column) for column, field in fields.items()}
    structs = ", ".join(
        f"named_struct('column_name', '{column}', 'rule', {rule})"
        for column, rule in rules.items()
    )
    # Spark has no codegen for the higher-order array filter, so short-circuit it for valid entries.
    problems = (
        when(expr("position < 0"), single_violation("*", "unreadable"))
        .when(expr(f"coalesce({', '.join(rules.values())}) IS NULL"), array())
        .otherwise(
            expr(f"filter(array({structs}), problem -> problem.rule IS NOT NULL)")
        )
    )
    return (
        entries.withColumns(
            {column: field.loaded() for column, field in fields.items()}
        )
        .withColumn("problems", problems)
        .withColumn("raw", expr("IF(size(problems) > 0, raw, NULL)"))
        .drop("entry")
    )
