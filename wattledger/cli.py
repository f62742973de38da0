"""The command line: ``python -m wattledger --help``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import astuple
from datetime import datetime, timezone
from functools import partial
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from wattledger import queries
from wattledger.jobs.daily import JobFailed, run_daily, withdraw_deliveries
from wattledger.jobs.layers import Layers
from wattledger.jobs.plants import PLANT_TABLES, run_plant_job
from wattledger.jobs.publishing import Names, publish_tables
from wattledger.jobs.reports import key_report, row_counts, rule_counts, stored_tables
from wattledger.jobs.yearly import YEARLY_TABLES, run_yearly_job
from wattledger.operators.frames import union_all
from wattledger.plans.landing.audit import audit_landing
from wattledger.plans.landing.bronze import PLANT_FILES, YEARLY_FILES
from wattledger.session import build_session
from wattledger.sources import catalog
from wattledger.sources.landing import folder_of
from wattledger.sources.tables import StoredTable

logger = logging.getLogger("wattledger")

# More than any report has.
_REPORT_ROWS = 100


def _utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time.astimezone(timezone.utc).replace(tzinfo=None) if time.tzinfo else time


_LAYERS = {"nargs": 3, "metavar": ("BRONZE", "SILVER", "GOLD")}
_SCHEMAS = {
    **_LAYERS,
    "help": "the schemas to publish the tables in (default: %(default)s)",
}
_OPTIONS = {
    "--landing": {"help": "the root of the landing folders"},
    "--yearly": {**_LAYERS, "help": "the folders of the yearly tables"},
    "--plants": {**_LAYERS, "help": "the folders of the plant tables"},
    "--yearly-schemas": {**_SCHEMAS, "default": astuple(Names.yearly)},
    "--plant-schemas": {**_SCHEMAS, "default": astuple(Names.plants)},
    "--run-time": {
        "type": _utc_time,
        "help": "the load date in ISO form (default: now, in UTC)",
    },
    "--start": {
        "type": _utc_time,
        "help": "the first delivery time to withdraw, in ISO form",
    },
    "--end": {
        "type": _utc_time,
        "help": "the first delivery time after those to withdraw",
    },
    "--catalog": {"help": "a catalog, such as spark_catalog"},
    "--schema": {"help": "a schema of the catalog"},
    "--table": {
        "default": "plant_real",
        "help": "the table's bare name (default: %(default)s)",
    },
    "name": {
        "choices": queries.__all__,
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--data-dir": {"help": "the folder of the raw Parquet tables"},
    "--location": {"help": "the folder that holds the stored table"},
    "--output": {
        "help": "a new folder for the whole result (default: show its first rows)"
    },
}


def daily(spark: SparkSession, args: Namespace) -> None:
    """Run the yearly job and, if it succeeded, the plant job. With a catalog, publish them."""
    names = _get_catalog_names(args) if args.catalog else None
    run_daily(spark, args.landing, *_get_layers(args), _get_run_time(args), names)


def withdraw(spark: SparkSession, args: Namespace) -> None:
    """Take a period's deliveries back out of all tables. With a catalog, publish them."""
    withdraw_deliveries(
        spark, *_get_layers(args), args.start, args.end, _get_run_time(args)
    )
    if args.catalog:
        register(spark, args)


def audit(spark: SparkSession, args: Namespace) -> None:
    """List the landed files that were skipped, still wait, or changed or vanished after loading."""
    files = union_all(
        audit_landing(spark, group, args.landing, layers.bronze)
        for group, layers in zip(
            (YEARLY_FILES, PLANT_FILES), _get_layers(args), strict=True
        )
    )
    # The jobs share the root, and a file is astray only if it is outside the folders of both.
    astray = folder_of("file_path", YEARLY_FILES.folders + PLANT_FILES.folders).isNull()
    _output_result(
        files.filter(astray | ~files["status"].isin("loaded", "outside")).distinct(),
        args,
    )


def yearly(spark: SparkSession, args: Namespace) -> None:
    """Take newly landed yearly files through to gold."""
    run_yearly_job(spark, args.landing, Layers(*args.yearly))


def plants(spark: SparkSession, args: Namespace) -> None:
    """Take newly landed plant files through to gold."""
    run_plant_job(spark, args.landing, Layers(*args.plants), _get_run_time(args))


def report(spark: SparkSession, args: Namespace) -> None:
    """Show the stored tables' row counts, quality rules and broken keys."""
    tables = _get_tables(spark, args)
    for rows in (row_counts(tables), rule_counts(spark, tables), key_report(tables)):
        rows.show(_REPORT_ROWS, truncate=False)


def unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders that no table reads any more. Use it after a run that succeeded."""
    for table in _get_tables(spark, args).values():
        for folder in table.unused_folders():
            print(folder)


def register(spark: SparkSession, args: Namespace) -> None:
    """Publish the stored tables, as they are now, in a catalog that outlasts this command."""
    publish_tables(spark, *_get_layers(args), _get_catalog_names(args))


def preview(spark: SparkSession, args: Namespace) -> None:
    """Show five rows of a table in a catalog and schema. Given its folder, name it there first."""
    if args.data_dir:
        rows = catalog.table_preview(
            spark, args.data_dir, args.table, args.catalog, args.schema
        )
    else:
        if args.location:
            catalog.create_schema(spark, args.catalog, args.schema)
            catalog.register(_find_stored_table(spark, args), args.catalog, args.schema)
        rows = catalog.preview(spark, args.catalog, args.schema, args.table)
    rows.show(truncate=False)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the library's queries on raw Parquet tables. With a location, a stream resumes."""
    run = getattr(queries, args.name)
    if args.location:
        if "location" not in signature(run).parameters:
            raise SystemExit(f"{args.name} stores no table, so it takes no --location.")
        run = partial(run, location=args.location)
    _output_result(run(spark, args.data_dir), args)


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_REPORT_ROWS, truncate=False)


def _get_run_time(args: Namespace) -> datetime:
    return args.run_time or datetime.now(timezone.utc).replace(tzinfo=None)


def _get_layers(args: Namespace) -> tuple[Layers, Layers]:
    return Layers(*args.yearly), Layers(*args.plants)


def _get_catalog_names(args: Namespace) -> Names:
    return Names(
        args.catalog, Layers(*args.yearly_schemas), Layers(*args.plant_schemas)
    )


def _get_tables(spark: SparkSession, args: Namespace) -> dict[str, StoredTable]:
    return stored_tables(spark, *_get_layers(args))


def _find_stored_table(spark: SparkSession, args: Namespace) -> StoredTable:
    for spec in YEARLY_TABLES + PLANT_TABLES:
        if (
            spec.name == args.table
            and (table := StoredTable(spark, spec, args.location)).version()
        ):
            return table
    raise SystemExit(f"No job has stored a table {args.table} in {args.location}.")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "wattledger", description="Renewable-energy tables on Spark."
    )
    commands = parser.add_subparsers(title="commands", metavar="COMMAND", required=True)

    def add(run: Callable[..., None], required: str, optional: str = "") -> None:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for option in required.split():
            command.add_argument(option, required=True, **_OPTIONS[option])
        for option in optional.split():
            command.add_argument(option, **_OPTIONS[option])

    schemas = "--yearly-schemas --plant-schemas"
    add(daily, "--landing --yearly --plants", f"--run-time --catalog {schemas}")
    add(yearly, "--landing --yearly")
    add(plants, "--landing --plants", "--run-time")
    add(withdraw, "--yearly --plants --start --end", f"--run-time --catalog {schemas}")
    add(audit, "--landing --yearly --plants", "--output")
    add(report, "--yearly --plants")
    add(unused, "--yearly --plants")
    add(register, "--yearly --plants --catalog", schemas)
    add(preview, "--catalog --schema", "--table --location --data-dir")
    add(query, "--data-dir", "name --location --output")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command, and return the exit status."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except JobFailed as failure:
        logger.exception(failure)
        return 1
    return 0
