"""Command-line interface to refresh, audit, release or inspect a lake, or run a job.

Reports go to standard output as JSON and logs to standard error. The exit code tells a
scheduler whether to retry: 0 for success, 1 for a failure, and 3 for a data quality error.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import SparkSession

from larder.datasets import DATASETS
from larder.errors import LarderError, DataQualityError
from larder.jobs import discover_jobs, takes_output
from larder.operators.gate import MAX_ERROR_RATE
from larder.plans.audit import audit_gold, audit_silver
from larder.plans.lake import FOLDERS, Lake
from larder.plans.refresh import FAILED, STAGE_SELECTIONS, RefreshFailed, refresh
from larder.plans.releases import ReleaseRegistry
from larder.runtime import Run, session

log = logging.getLogger(__name__)

EXIT_OK, EXIT_FAILED, EXIT_REFUSED = 0, 1, 3

PREVIEW_ROWS = 20

Report = dict[str, Any]


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        print(_format_job_list())
        return EXIT_OK
    if (
        args.command == "run"
        and args.output
        and not takes_output(discover_jobs()[args.job])
    ):
        parser.error(
            f"{args.job} keeps no tables, so it takes no --output; see --result"
        )
    if (
        args.command != "run"
        and not args.root
        and len(_get_folder_overrides(args)) < len(FOLDERS)
    ):
        parser.error("give --root or all five folders")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    try:
        with session(f"larder {args.command}") as spark:
            report, exit_code = args.action(spark, args), EXIT_OK
    except RefreshFailed as exc:
        report, exit_code = asdict(exc.report), _log_failure(exc.__cause__)
    except LarderError as exc:
        report, exit_code = {"status": FAILED, **exc.describe()}, _log_failure(exc)
    print(json.dumps(report, indent=2, default=str))
    return exit_code


def _refresh(spark: SparkSession, args: argparse.Namespace) -> Report:
    return asdict(refresh(_open_lake(spark, args), args.stage, args.max_error_rate))


def _audit_silver(spark: SparkSession, args: argparse.Namespace) -> Report:
    lake = _open_lake(spark, args)
    watched_folders = lake.watched("raw", "quarantine")
    return audit_silver(lake.bronze.delivery(), lake.silver, Run(), watched_folders)


def _audit_gold(spark: SparkSession, args: argparse.Namespace) -> Report:
    lake = _open_lake(spark, args)
    watched_folders = lake.watched("raw", "bronze", "quarantine")
    return audit_gold(
        lake.silver.delivery(), lake.gold, Run(), dict(args.expect), watched_folders
    )


def _release(spark: SparkSession, args: argparse.Namespace) -> Report:
    lake = _open_lake(spark, args)
    return asdict(ReleaseRegistry(lake.gold).publish(lake.silver.delivery(), Run()))


def _status(spark: SparkSession, args: argparse.Namespace) -> Report:
    lake = _open_lake(spark, args)
    layers = {
        layer.name: layer.describe() for layer in (lake.bronze, lake.silver, lake.gold)
    }
    return {
        **layers,
        "quarantine": {name: lake.quarantine.attempts(name) for name in DATASETS},
    }


def _run_job(spark: SparkSession, args: argparse.Namespace) -> Report:
    options = {"output": args.output} if args.output else {}
    result = discover_jobs()[args.job](spark, args.input, **options)
    if args.result:
        result.write.parquet(args.result)
        return {"job": args.job, "result": args.result}
    preview = [row.asDict(recursive=True) for row in result.take(PREVIEW_ROWS)]
    return {"job": args.job, "first_rows": preview}


def _format_job_list() -> str:
    jobs = discover_jobs()
    width = max(map(len, jobs))
    summaries = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in jobs.items()
    }
    return "\n".join(
        f"{name:{width}}  {summary}" for name, summary in summaries.items()
    )


def _open_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake.at(spark, args.root, args.format, **_get_folder_overrides(args))


def _get_folder_overrides(args: argparse.Namespace) -> dict[str, str]:
    return {name: path for name in FOLDERS if (path := getattr(args, name))}


def _log_failure(cause: BaseException) -> int:
    """Log the cause of the failure and return the corresponding exit code."""
    is_quality_error = isinstance(cause, DataQualityError)
    log.error("%s", cause, exc_info=None if is_quality_error else cause)
    return EXIT_REFUSED if is_quality_error else EXIT_FAILED


def _parse_expected_count(text: str) -> tuple[str, int]:
    dataset, _, row_count = text.partition("=")
    if not row_count.isdecimal():
        raise argparse.ArgumentTypeError(f"expected DATASET=ROWS, got {text!r}")
    return dataset, int(row_count)


def _build_parser() -> argparse.ArgumentParser:
    lake_parser = argparse.ArgumentParser(add_help=False)
    lake_parser.add_argument(
        "--root", help=f"the folder that holds {', '.join(FOLDERS)}"
    )
    for name in FOLDERS:
        lake_parser.add_argument(
            f"--{name}", metavar="FOLDER", help=f"instead of ROOT/{name}"
        )
    lake_parser.add_argument(
        "--format", default="parquet", help="the Spark format to write tables in"
    )

    parser = argparse.ArgumentParser(prog="larder", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    command = commands.add_parser(
        "refresh", parents=[lake_parser], help="run one stage or all three"
    )
    command.add_argument("--stage", choices=STAGE_SELECTIONS, default="full")
    command.add_argument("--max-error-rate", type=float, default=MAX_ERROR_RATE)
    command.set_defaults(action=_refresh)

    command = commands.add_parser(
        "audit-silver", parents=[lake_parser], help="publish Silver with proof"
    )
    command.set_defaults(action=_audit_silver)

    command = commands.add_parser(
        "audit-gold", parents=[lake_parser], help="publish Gold with proof"
    )
    command.add_argument(
        "--expect",
        type=_parse_expected_count,
        action="append",
        default=[],
        metavar="DATASET=ROWS",
    )
    command.set_defaults(action=_audit_gold)

    command = commands.add_parser(
        "release", parents=[lake_parser], help="publish Gold as a release"
    )
    command.set_defaults(action=_release)

    command = commands.add_parser(
        "status", parents=[lake_parser], help="show what the lake holds now"
    )
    command.set_defaults(action=_status)

    commands.add_parser("jobs", help="list the jobs")

    command = commands.add_parser("run", help="run a job on a folder of input tables")
    command.add_argument("job", choices=discover_jobs(), metavar="JOB")
    command.add_argument("--input", required=True, metavar="FOLDER")
    command.add_argument(
        "--output", metavar="FOLDER", help="where the job keeps its tables"
    )
    command.add_argument(
        "--result", metavar="FOLDER", help="a new folder for all result rows"
    )
    command.set_defaults(action=_run_job)
    return parser
