"""Command-line interface to list jobs, import export files, run a job and list unused folders."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import date

from tillroll import jobs
from tillroll.model import DOCUMENT_TABLES
from tillroll.plans.loading.intake import import_export
from tillroll.session import build_session
from tillroll.sources.tables import Tables
from tillroll.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Receipt analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    import_parser = subparsers.add_parser(
        "import", help="add newline-delimited JSON files to an export"
    )
    import_parser.add_argument(
        "export", choices=[table.export for table in DOCUMENT_TABLES]
    )
    import_parser.add_argument(
        "path", help="a folder of delivered_on=<date> folders, or one delivery"
    )
    import_parser.add_argument("data_dir", help="the folder that keeps the exports")
    import_parser.add_argument(
        "--delivered-on",
        type=date.fromisoformat,
        help="the date, if the path is one delivery",
    )
    import_parser.set_defaults(command=_import_export_lines)

    superseded_parser = subparsers.add_parser(
        "superseded", help="list the folders that no table uses any more"
    )
    superseded_parser.add_argument("warehouse")
    superseded_parser.set_defaults(command=_list_superseded_folders)

    run_parser = subparsers.add_parser(
        "run", help="run a job and show or save its result"
    )
    run_parser.add_argument("job", choices=jobs.__all__, metavar="job")
    run_parser.add_argument(
        "data_dir", help="a folder of Parquet tables, or a warehouse"
    )
    run_parser.add_argument(
        "--warehouse", help="where a job writes; without it, a scratch copy"
    )
    run_parser.add_argument(
        "--output", help="a new folder to save the result in, as Parquet"
    )
    run_parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, such as k=10; the value is JSON or plain text",
    )
    run_parser.set_defaults(command=_run_job)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    width = max(map(len, jobs.__all__))
    for name in jobs.__all__:
        summary = inspect.getdoc(getattr(jobs, name)).splitlines()[0].replace("``", "")
        print(f"{name:{width}}  {summary}")


def _import_export_lines(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), arguments.data_dir)
    imported_df = import_export(
        warehouse, arguments.export, arguments.path, arguments.delivered_on
    )
    print(f"{imported_df.count()} lines added to {arguments.export}")


def _list_superseded_folders(arguments: argparse.Namespace) -> None:
    for folder in Tables(build_session(), arguments.warehouse).superseded_folders():
        print(folder)


def _run_job(arguments: argparse.Namespace) -> None:
    job = getattr(jobs, arguments.job)
    parameters = dict(arguments.set)
    if arguments.warehouse:
        parameters["warehouse_dir"] = arguments.warehouse
    if (
        unknown_parameters := parameters.keys()
        - list(inspect.signature(job).parameters)[2:]
    ):
        raise SystemExit(
            f"{arguments.job} takes no {', '.join(sorted(unknown_parameters))}"
        )
    result_df = job(build_session(), arguments.data_dir, **parameters)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(arguments.show, truncate=False)


def _parse_parameter(assignment: str) -> tuple[str, object]:
    name, value = assignment.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
