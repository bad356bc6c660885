"""Load tables, look at the load log, and run the asset warehouse's jobs."""

import argparse
import json
import sys
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from varve.context import LoadContext, LoadType
from varve.loaders.presets import loader_for
from varve.operators.checks import LoadError
from varve.plans.catalog import jobs
from varve.session import build_session
from varve.sources.logs import Status
from varve.sources.query import evaluate_query
from varve.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    try:
        return arguments.command(arguments) or 0
    except LoadError as error:
        print(f"The batch was not loaded: {error}", file=sys.stderr)
        return 1


def _load(arguments: argparse.Namespace) -> int:
    """Load one batch into a table."""
    spark = build_session()
    warehouse = Warehouse(spark, arguments.warehouse)
    loader = loader_for(warehouse=warehouse, **json.loads(arguments.table.read_text()))
    context = LoadContext.from_settings(
        arguments.session,
        arguments.package,
        arguments.settings,
        arguments.load_type,
        arguments.effective_at,
    )
    if arguments.query:
        found = {name: warehouse.find(name) for name in loader.spec.sources}
        tables = {name: table.read() for name, table in found.items() if table}
        with evaluate_query(spark, arguments.query, tables) as source:
            result = loader.run(source, context)
    else:
        result = loader.run(
            spark.read.load(arguments.source, arguments.format), context
        )
    print(json.dumps({"status": result.status, **result.counts}))
    return int(result.status is Status.FAILED)


def _release(arguments: argparse.Namespace) -> None:
    """Let a load run again that a lost process left marked as running."""
    log = Warehouse(build_session(), arguments.warehouse).log
    context = LoadContext(arguments.session, arguments.package)
    log.append(arguments.name, context, Status.READY, message="released by hand")


def _log(arguments: argparse.Namespace) -> None:
    """Show the latest entries of the load log."""
    entries = Warehouse(build_session(), arguments.warehouse).log.entries(
        arguments.name
    )
    shown = entries.select(
        "logged_at", "object_code", "session_no", "status", "message"
    )
    shown.orderBy("logged_at", ascending=False).show(arguments.rows, truncate=False)


def _jobs(arguments: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in jobs().items():
        print(f"{name}: {job.__doc__.splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run a job, and show its result or write it as Parquet."""
    result = jobs()[arguments.job](build_session(), arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="varve", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(action, *required: str) -> argparse.ArgumentParser:
        added = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        added.set_defaults(command=action)
        for option in required:
            added.add_argument(option, required=True)
        return added

    load = command(_load, "--warehouse", "--session", "--package")
    load.add_argument(
        "table", type=Path, help="a JSON file with the table's kind and declaration"
    )
    source = load.add_mutually_exclusive_group(required=True)
    source.add_argument("--source", help="the path of the batch's files")
    source.add_argument(
        "--query", help="Spark SQL, which may read the table's declared sources"
    )
    load.add_argument("--format", default="parquet", help="the file format of --source")
    load.add_argument(
        "--load-type", type=LoadType, help="Initial, Full or Delta (the default)"
    )
    load.add_argument(
        "--effective-at", type=datetime.fromisoformat, help="in UTC; default: now"
    )
    load.add_argument("--settings", default="{}", help="load settings as JSON")

    release = command(_release, "--warehouse", "--session", "--package")
    release.add_argument("name", help="the table")

    log = command(_log, "--warehouse")
    log.add_argument("name", nargs="?", help="a table; default: all")
    log.add_argument("--rows", type=int, default=20)

    command(_jobs)

    run = command(_run, "--data")
    run.add_argument("job", choices=jobs(), metavar="job")
    run.add_argument("--output", help="a new folder for the result")
    return parser
