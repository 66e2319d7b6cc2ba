"""Load and maintain a rail data warehouse, and train models on it."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from railcast.analytics.feeds import (
    build_download_requests,
    build_fetch_plan,
    resolve_lookback_period,
)
from railcast.ml.classifier import Classifier
from railcast.ml.delay import score_new_connections
from railcast.ml.occupancy import distance_experiment
from railcast.ml.specs import DELAY_MODEL
from railcast.ml.split import mark_training_rows
from railcast.ml.training import fit_and_evaluate, stored_examples
from railcast.plans.catalog import discover_jobs
from railcast.session import build_session
from railcast.sources.database import Database
from railcast.sources.download import download
from railcast.sources.landing import Landing
from railcast.sources.records import Prefixes
from railcast.storage.table import Table
from railcast.streaming.pages import insert_if_absent, quarantine_empty_pages
from railcast.streaming.runner import FILES_PER_BATCH, Schedule, run_to_end
from railcast.warehouse import corrections, maintenance, retention
from railcast.warehouse.catalog import Warehouse
from railcast.warehouse.exchange import send_tables
from railcast.warehouse.load import load_warehouse
from railcast.warehouse.quarantine import count_violations
from railcast.warehouse.reader import WarehouseReader
from railcast.warehouse.status import get_table_status

Command = Callable[[SparkSession, Namespace], DataFrame | None]

MAX_DISPLAY_ROWS = 100


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _prefix(text: str) -> tuple[str, str]:
    kind, uri = _assignment(text)
    valid_kinds = [field.name for field in fields(Prefixes)]
    if kind not in valid_kinds:
        raise argparse.ArgumentTypeError(
            f"expected KIND=URI, where KIND is one of {', '.join(valid_kinds)}"
        )
    return kind, uri


_REPEATABLE_KWARGS = {"action": "append", "default": []}
_OPTIONS = {
    "job": {
        "choices": sorted(discover_jobs()),
        "metavar": "JOB",
        "help": "one of: %(choices)s",
    },
    "query": {"help": "SQL over the published tables and views"},
    "--keep": {
        "help": "folder for the tables, models and exports that the job stores; otherwise they are scratch"
    },
    "--view": {
        **_REPEATABLE_KWARGS,
        "type": _assignment,
        "help": "NAME=QUERY of a view to publish beside the standard ones",
    },
    "--refetched": {
        "required": True,
        "help": "folder where a second fetch of the files has landed",
    },
    "--data": {"required": True, "help": "folder of a data set's Parquet tables"},
    "--landing": {"required": True, "help": "folder where the raw files land"},
    "--prefix": {
        **_REPEATABLE_KWARGS,
        "type": _prefix,
        "help": "a prefix of the feeds' identifiers, as KIND=URI",
    },
    "--feed": {
        **_REPEATABLE_KWARGS,
        "type": _assignment,
        "help": "NAME=URL, to which each slot's time is appended",
    },
    "--file": {
        **_REPEATABLE_KWARGS,
        "type": _assignment,
        "help": "PATH=URL of a station list or feedback log",
    },
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--url": {"required": True, "help": "JDBC URL of the database"},
    "--model": {"required": True, "help": "folder of the saved model"},
    "--predictions": {"required": True, "help": "folder of the table of predictions"},
    "--checkpoint": {
        "required": True,
        "help": "folder where the stream remembers its progress",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute', instead of stopping when done"
    },
    "--wipe": {
        "action": "store_true",
        "help": "replace all tables instead of adding connections",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on invalid input instead of quarantining it",
    },
    "--start": {
        "type": datetime.fromisoformat,
        "help": "start of the period; a month before its end by default",
    },
    "--end": {
        "type": datetime.fromisoformat,
        "help": "end of the period; now by default",
    },
    "--force": {
        "action": "store_true",
        "help": "include the files that have already landed",
    },
    "--output": {
        "help": f"new folder for the result as Parquet; otherwise {MAX_DISPLAY_ROWS} rows are shown"
    },
}
_INGEST_OPTIONS = ("--landing", "--prefix", "--warehouse")


def load(spark: SparkSession, args: Namespace) -> None:
    """Load landed files: a full load on the first run, then incremental loads of new connections."""
    load_warehouse(
        spark,
        args.landing,
        args.warehouse,
        args.wipe,
        args.strict,
        Prefixes(**dict(args.prefix)),
    )


def follow(spark: SparkSession, args: Namespace) -> None:
    """Stream connections from landed pages into the warehouse, including late-arriving pages."""
    landing = _create_landing(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    stream = landing.connection_stream(FILES_PER_BATCH)
    schedule = Schedule(args.checkpoint, args.every)
    quarantine_empty_pages(landing, warehouse.quarantine("connection"))
    run_to_end(spark, lambda: insert_if_absent(stream, warehouse, schedule))


def check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count data quality violations in the landed files without loading them."""
    landing = _create_landing(spark, args)
    return count_violations(
        landing.connections(), landing.stations(), landing.reports()
    )


def plan_fetch(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the pages that have yet to be fetched."""
    start, end = resolve_lookback_period(datetime.now(), args.start, args.end)
    pages = (
        Landing(spark, args.landing).files().filter("page_path LIKE '%/connections/%'")
    )
    return build_fetch_plan(pages, start, end, args.force)


def fetch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Download the pages and files that have not landed yet, and list the requests that failed."""
    landing = Landing(spark, args.landing)
    period = resolve_lookback_period(datetime.now(), args.start, args.end)
    landing.folder.create()
    requests = build_download_requests(
        landing.files(), dict(args.feed), dict(args.file), period, args.force
    )
    return download(requests, landing).filter("error IS NOT NULL")


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill connections from late pages that landed behind the high-water mark."""
    return maintenance.backfill_late_pages(
        _create_landing(spark, args), Warehouse(spark, args.warehouse)
    )


def upsert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert connections from all landed pages, keeping the latest published times and delays."""
    return maintenance.upsert_connections(
        _create_landing(spark, args), Warehouse(spark, args.warehouse)
    )


def merge_stations(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the landed station list into the warehouse."""
    return maintenance.merge_stations(
        _create_landing(spark, args), Warehouse(spark, args.warehouse)
    )


def refresh_hops(spark: SparkSession, args: Namespace) -> None:
    """Append new reports and recompute the hops of the runs that changed."""
    warehouse = Warehouse(spark, args.warehouse)
    maintenance.append_reports(_create_landing(spark, args), warehouse)
    maintenance.refresh_hops(warehouse)


def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate connections by stops and times, keeping the most recently stored row."""
    maintenance.remove_duplicate_connections(Warehouse(spark, args.warehouse))


def replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reload quarantined pages and lines from their corrected versions."""
    return corrections.replay_quarantine(
        *_create_original_and_refetched_landings(spark, args),
        Warehouse(spark, args.warehouse),
    )


def reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile the warehouse with corrected pages, withdrawn connections and the full refetched log."""
    return corrections.reconcile(
        *_create_original_and_refetched_landings(spark, args),
        Warehouse(spark, args.warehouse),
    )


def obsolete(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the folders that hold no current rows and can be removed."""
    return retention.obsolete_folders(Warehouse(spark, args.warehouse))


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish all tables and views to the warehouse catalog so that other sessions can query them."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.publish()
    for name, query in args.view:
        warehouse.publish_sql(name, query)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query the published tables and views."""
    return WarehouseReader(spark, args.warehouse).sql(args.query)


def status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show each table's size and the high-water mark."""
    warehouse = Warehouse(spark, args.warehouse)
    existing_tables = {
        name: table.read()
        for name, table in warehouse.tables().items()
        if table.exists()
    }
    return get_table_status(existing_tables | {"connection": warehouse.connections()})


def send(spark: SparkSession, args: Namespace) -> None:
    """Append missing warehouse rows to an external SQL database."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = (
        warehouse.connections(),
        warehouse.stations(),
        warehouse.reports(),
        warehouse.hops(),
    )
    send_tables(Database(spark, args.url), *tables)


def train_delay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save the delay model, and return its confusion matrix."""
    examples = stored_examples(
        Warehouse(spark, args.warehouse).delay_features(), DELAY_MODEL
    )
    training_result = fit_and_evaluate(mark_training_rows(examples), DELAY_MODEL)
    training_result.model.save(spark, args.model)
    return training_result.evaluation


def score_delay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict the delay class of every reported departure with the saved model."""
    return Classifier.load(spark, args.model).predict(
        Warehouse(spark, args.warehouse).delay_features()
    )


def score_new(spark: SparkSession, args: Namespace) -> None:
    """Add delay predictions for the departures loaded since the last call."""
    score_new_connections(
        Warehouse(spark, args.warehouse), args.model, Table(spark, args.predictions)
    )


def crowding_experiment(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate the occupancy model with and without per-station hop counts."""
    warehouse = Warehouse(spark, args.warehouse)
    return distance_experiment(
        warehouse.occupancy_features(), warehouse.hops(), warehouse.stations()
    )


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined job on a dataset."""
    job = discover_jobs()[args.job]
    if not args.keep:
        return job(spark, args.data)
    if "output_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{args.job} stores nothing beside its result; use --output to keep that."
        )
    return job(spark, args.data, output_dir=args.keep)


_COMMAND_OPTIONS: dict[Command, tuple[str, ...]] = {
    load: (*_INGEST_OPTIONS, "--wipe", "--strict"),
    follow: (*_INGEST_OPTIONS, "--checkpoint", "--every"),
    check: ("--landing", "--prefix", "--output"),
    plan_fetch: ("--landing", "--start", "--end", "--force", "--output"),
    fetch: ("--landing", "--feed", "--file", "--start", "--end", "--force", "--output"),
    backfill: (*_INGEST_OPTIONS, "--output"),
    upsert: (*_INGEST_OPTIONS, "--output"),
    merge_stations: (*_INGEST_OPTIONS, "--output"),
    refresh_hops: _INGEST_OPTIONS,
    deduplicate: ("--warehouse",),
    replay: (*_INGEST_OPTIONS, "--refetched", "--output"),
    reconcile: (*_INGEST_OPTIONS, "--refetched", "--output"),
    obsolete: ("--warehouse", "--output"),
    publish: ("--warehouse", "--view"),
    sql: ("query", "--warehouse", "--output"),
    status: ("--warehouse", "--output"),
    send: ("--warehouse", "--url"),
    train_delay: ("--warehouse", "--model", "--output"),
    score_delay: ("--warehouse", "--model", "--output"),
    score_new: ("--warehouse", "--model", "--predictions"),
    crowding_experiment: ("--warehouse", "--output"),
    run: ("job", "--data", "--keep", "--output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, reusing the active Spark session if there is one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("railcast").setLevel(logging.INFO)
    result = args.command(SparkSession.getActiveSession() or build_session(), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="railcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMAND_OPTIONS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _create_landing(spark: SparkSession, args: Namespace) -> Landing:
    return Landing(spark, args.landing, Prefixes(**dict(args.prefix)))


def _create_original_and_refetched_landings(
    spark: SparkSession, args: Namespace
) -> tuple[Landing, Landing]:
    original = _create_landing(spark, args)
    return original, Landing(spark, args.refetched, original.prefixes)
