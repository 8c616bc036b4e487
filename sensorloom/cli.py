"""Command-line interface. Every command exits with status 0 on success and non-zero on failure."""

from __future__ import annotations

import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from sensorloom import queries
from sensorloom.incremental.alerts import AlertFeed
from sensorloom.incremental.batches import apply_pending_load_dates
from sensorloom.incremental.compaction import TARGET_FILE_BYTES
from sensorloom.incremental.hourly import HourlyRollup
from sensorloom.incremental.readings import CorrectedReadings
from sensorloom.incremental.register import upsert_registry
from sensorloom.incremental.retention import ReadingStore, compact_and_report
from sensorloom.operators.quality import Suite
from sensorloom.plans.catalogue import profile_warehouse
from sensorloom.plans.ingest import ingest, stored_fields
from sensorloom.plans.landed import LandedFiles, apply_landed_files
from sensorloom.plans.models import Models, build_models, open_warehouse
from sensorloom.plans.panels import PANELS, View
from sensorloom.plans.publish import publish_sources
from sensorloom.plans.refresh import CheckRun, check_warehouse, refresh
from sensorloom.session import build_session
from sensorloom.sources.register_files import read_register_files
from sensorloom.sources.scratch import checkpoint
from sensorloom.sources.suites import read_suite
from sensorloom.sources.tables import (
    count_table_rows,
    read_table,
    replace_table,
    sample_record,
)
from sensorloom.streaming.alerts import FaultSessions, LiveAlerts, WarningEscalations
from sensorloom.streaming.arrival import ingest_on_arrival, stream_arrivals
from sensorloom.streaming.resends import FirstCopies
from sensorloom.streaming.rollups import LiveHourlyMetrics, SiteLoad
from sensorloom.streaming.runner import follow, watch_readings
from sensorloom.streaming.status import LiveHealth, SilentMachines

Query = Callable[[SparkSession, str], DataFrame]
Command = Callable[[SparkSession, Namespace], int | None]

MERGED_TABLES = {
    "hourly": HourlyRollup,
    "alerts": AlertFeed,
    "readings": CorrectedReadings,
    "store": ReadingStore,
}
COMPACTED_TABLES = {
    "hourly": HourlyRollup,
    "alerts": AlertFeed,
    "readings": CorrectedReadings,
    "site-load": SiteLoad,
    "first-copies": FirstCopies,
    "landed": LandedFiles,
}
LIVE_TABLES = {
    "hourly": LiveHourlyMetrics,
    "alerts": LiveAlerts,
    "health": LiveHealth,
    "first-copies": FirstCopies,
    "silent": SilentMachines,
    "fault-sessions": FaultSessions,
    "site-load": SiteLoad,
    "escalations": WarningEscalations,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    return args.run(spark or build_session(local_cores=args.local_cores), args) or 0


def get_builtin_queries() -> dict[str, Query]:
    """Return the public query functions in `sensorloom.queries`, keyed by name."""
    module_infos = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in (import_module(module_info.name) for module_info in module_infos)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _refresh(spark: SparkSession, args: Namespace) -> int:
    """Load, build and check a warehouse."""
    suite = _load_suite(spark, args)
    result = refresh(
        spark,
        args.root,
        args.warehouse,
        suite=suite,
        keep_extra_fields=args.keep_extra_fields,
    )
    _show(result.summary(), args)
    return 0 if result.succeeded else 1


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Replace the raw tables from the first complete source root."""
    tables = ingest(spark, args.root, args.warehouse, args.keep_extra_fields)
    _show(count_table_rows(tables), args)
    _show(sample_record(tables["raw_telemetry"]), args)


def _build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the marts from the stored raw tables."""
    build_models(Models(spark, args.warehouse), args.warehouse)


def _check(spark: SparkSession, args: Namespace) -> int:
    """Run the data checks on a built warehouse."""
    return _report_checks(
        check_warehouse(spark, args.warehouse, _load_suite(spark, args)), args
    )


def _apply(spark: SparkSession, args: Namespace) -> int:
    """Apply newly landed reading files to a built warehouse and run the data checks."""
    checks = apply_landed_files(
        spark, args.landing, args.warehouse, keep_extra_fields=args.keep_extra_fields
    )
    return _report_checks(checks, args)


def _profile(spark: SparkSession, args: Namespace) -> None:
    """List every column of a warehouse's models with its description, checks and values."""
    _write_or_show(
        profile_warehouse(spark, args.warehouse, _load_suite(spark, args)), args
    )


def _fields(spark: SparkSession, args: Namespace) -> None:
    """List all declared and undeclared fields in a warehouse's raw tables."""
    _write_or_show(stored_fields(spark, args.warehouse), args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Query a built warehouse's models by name."""
    open_warehouse(spark, args.warehouse)
    _write_or_show(spark.sql(args.statement), args)


def _panel(spark: SparkSession, args: Namespace) -> None:
    """Compute a dashboard panel from the stored marts."""
    view = View(
        spark,
        args.warehouse,
        args.machine,
        args.site,
        args.temp_line,
        args.vibration_line,
    )
    _write_or_show(PANELS[args.name](view), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a data directory."""
    _write_or_show(get_builtin_queries()[args.name](spark, args.data_dir), args)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Export a data directory as a source root."""
    table_names = ["raw_telemetry", "raw_incidents", "raw_error_codes", "raw_sites"]
    tables = [read_table(spark, args.data_dir, name) for name in table_names]
    _show(
        publish_sources(*tables, args.target, args.mirror, args.compression).summary(),
        args,
    )


def _register(spark: SparkSession, args: Namespace) -> None:
    """Upsert landed registry files into the machine registry."""
    registry_df = read_table(spark, args.warehouse, "raw_machines")
    merged_df = upsert_registry(
        registry_df, read_register_files(spark, args.landing), args.warehouse
    )
    _show(merged_df.groupBy("change").count(), args)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Apply pending load dates to an incremental table."""
    raw_df = read_table(spark, args.data_dir, "raw_telemetry")
    for load_date in apply_pending_load_dates(
        MERGED_TABLES[args.name](spark, args.target), raw_df, args.through
    ):
        print(f"Applied {load_date}")


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the batches of an incremental or streaming table."""
    COMPACTED_TABLES[args.name](spark, args.target).compact()


def _compact_store(spark: SparkSession, args: Namespace) -> None:
    """Compact a store's small files and list its unused directories."""
    store = ReadingStore(spark, args.target)
    if args.output:
        _write_or_show(compact_and_report(store, args.file_bytes), args)
    else:
        store.compact(args.file_bytes)
    for path in store.unused_folders():
        print(path)


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Aggregate a store's expired readings and list its unused directories."""
    for path in ReadingStore(spark, args.target).expire(args.keep_days):
        print(path)


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Load JSON-lines files as they land."""
    ingest_on_arrival(spark, args.landing, args.target, args.every).awaitTermination()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Update a streaming table from a stream of readings."""
    if args.name != "alerts":
        table = LIVE_TABLES[args.name](spark, args.target)
    elif args.data_dir:
        # Checkpoint the error codes, because a refresh may overwrite them while the stream runs.
        error_codes_df = checkpoint(read_table(spark, args.data_dir, "raw_error_codes"))
        table = LiveAlerts(spark, args.target, error_codes_df)
    else:
        raise SystemExit(
            "Alerts need --data-dir, for the descriptions of their error codes"
        )
    if args.arrivals:
        readings_df = stream_arrivals(spark, args.arrivals)
    else:
        readings_df = watch_readings(spark, args.landing)
    follow(readings_df, table, args.every).awaitTermination()


def _load_suite(spark: SparkSession, args: Namespace) -> Suite:
    return read_suite(spark, args.suite) if args.suite else Suite()


def _report_checks(checks: CheckRun, args: Namespace) -> int:
    _show(checks.report, args)
    return 1 if checks.failed else 0


def _show(df: DataFrame, args: Namespace) -> None:
    df.show(args.rows, truncate=False)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        replace_table(df, args.output)
    else:
        _show(df, args)


_OPTIONS = {
    "root": dict(
        action="append", required=True, help="a source root; repeat to name fallbacks"
    ),
    "warehouse": dict(required=True, help="the folder of raw tables and marts"),
    "data-dir": dict(
        required=True, help="a folder of input tables, such as a warehouse"
    ),
    "landing": dict(required=True, help="the folder in which files arrive"),
    "target": dict(required=True, help="the folder to write to"),
    "output": dict(
        help="store the whole result here as Parquet instead of printing it"
    ),
    "suite": dict(
        help="a YAML file of checks and descriptions, instead of the standard six checks"
    ),
    "keep-extra-fields": dict(
        action="store_true", help="store undeclared fields; quarantine bad lines"
    ),
    "keep-days": dict(type=int, default=30, help="how many dates stay in full detail"),
    "file-bytes": dict(
        type=int, default=TARGET_FILE_BYTES, help="the size that files should have"
    ),
    "mirror": dict(
        action="append", default=[], help="a further root to copy to; may be repeated"
    ),
    "compression": dict(
        choices=["gzip", "none"], default="gzip", help="of the readings' files"
    ),
    "every": dict(help="keep running at this interval, such as '15 minutes'"),
    "through": dict(
        type=date.fromisoformat, required=True, help="the last complete load date"
    ),
    "machine": dict(action="append", help="a machine to show; may be repeated"),
    "site": dict(action="append", help="a site to show; may be repeated"),
    "temp-line": dict(
        type=float, default=View.temp_line, help="the warning line in °C"
    ),
    "vibration-line": dict(
        type=float, default=View.vibration_line, help="the line in mm/s"
    ),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "sensorloom", description="Analytics for equipment sensor readings."
    )
    parser.add_argument(
        "--local-cores", type=int, help="run locally on this many cores"
    )
    parser.add_argument("--rows", type=int, default=50, help="how many rows to print")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command, *options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    add_command("refresh", _refresh, "root", "warehouse", "suite", "keep-extra-fields")
    add_command("ingest", _ingest, "root", "warehouse", "keep-extra-fields")
    add_command("build", _build, "warehouse")
    add_command("check", _check, "warehouse", "suite")
    add_command("apply", _apply, "landing", "warehouse", "keep-extra-fields")
    add_command("profile", _profile, "warehouse", "suite", "output")
    add_command("fields", _fields, "warehouse", "output")
    add_command("sql", _sql, "warehouse", "output").add_argument("statement")
    panel_options = ("machine", "site", "temp-line", "vibration-line")
    add_command("panel", _panel, "warehouse", *panel_options, "output").add_argument(
        "name", choices=PANELS
    )
    add_command("query", _query, "data-dir", "output").add_argument(
        "name",
        choices=sorted(get_builtin_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    add_command("publish", _publish, "data-dir", "target", "mirror", "compression")
    add_command("register", _register, "landing", "warehouse")
    merge_parser = add_command("merge", _merge, "data-dir", "target", "through")
    merge_parser.add_argument("name", choices=MERGED_TABLES)
    add_command("compact", _compact, "target").add_argument(
        "name", choices=COMPACTED_TABLES
    )
    add_command("compact-store", _compact_store, "target", "file-bytes", "output")
    add_command("expire", _expire, "target", "keep-days")
    add_command("watch", _watch, "landing", "target", "every")

    stream_parser = add_command("stream", _stream, "target", "every")
    stream_parser.add_argument("name", choices=LIVE_TABLES)
    stream_parser.add_argument(
        "--data-dir", help="the folder that holds raw_error_codes, for alerts"
    )
    source_group = stream_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--arrivals", help="the target of a watch command")
    source_group.add_argument(
        "--landing", help="a folder in which Parquet files of raw readings arrive"
    )
    return parser
