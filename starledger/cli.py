"""Command-line interface: ``python -m starledger JOB --data FOLDER --output FOLDER``."""

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from starledger.layout import DEFAULT_LAYOUT, URL_MARKER
from starledger.operators.requests import RunMode
from starledger.plans import (
    archive,
    backups,
    dispatch,
    exports,
    intake,
    migration,
    page_archive,
    recovery,
    retention,
    runs,
    targeting,
)
from starledger.plans.workspace import Workspace
from starledger.queries.registry import get_all_queries
from starledger.schemas import INPUT_SCHEMAS, MAX_PAGE_DEPTH, STARS
from starledger.session import build_session
from starledger.sources.inputs import InputTables
from starledger.sources.versioned import VersionedTable
from starledger.streaming.health import BlockEpisodes, CaptureHealth
from starledger.streaming.pages import NewReviews, ReviewRefresh, StarCounts
from starledger.streaming.ratings import CurrentRatings, RatingDrops

_STREAMING_JOBS = {
    job.name: job
    for job in (
        StarCounts,
        ReviewRefresh,
        NewReviews,
        CurrentRatings,
        RatingDrops,
        CaptureHealth,
        BlockEpisodes,
    )
}


def _parse_mode(text: str) -> RunMode:
    return (
        RunMode[text.upper()]
        if text.upper() in RunMode.__members__
        else RunMode(int(text))
    )


def _parse_table_path(text: str) -> tuple[str, str | None]:
    name, separator, path = text.partition("=")
    if not separator or name not in INPUT_SCHEMAS:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH, with NAME one of {', '.join(INPUT_SCHEMAS)}"
        )
    return name, path or None


def _parse_star_slugs(text: str) -> tuple[str, ...]:
    slugs = tuple(text.split(","))
    if not len(slugs) == len(set(slugs)) == len(STARS):
        raise argparse.ArgumentTypeError(
            "expected five different names, for one to five stars, separated by commas"
        )
    return slugs


def _run_strict(
    workspace: Workspace, mode: RunMode, snapshot_date: date, page_depth: int
) -> None:
    """Run in strict mode: if any page cannot be read, write only the error list and fail."""
    error_count = runs.run_strict(workspace, mode, snapshot_date, page_depth).count()
    if error_count:
        raise ValueError(
            f"the run was not written: {error_count} errors are listed in {workspace.path('run_errors')}"
        )


def _run_stream(
    workspace: Workspace, stream: str, interval: str | None, files_per_batch: int | None
) -> DataFrame:
    """Run a streaming job from its checkpoint."""
    job = _STREAMING_JOBS[stream](workspace)
    job.start(files_per_batch, interval).awaitTermination()
    return job.result()


def _table(workspace: Workspace, name: str) -> VersionedTable:
    return intake.page_store(workspace) if name == "pages" else getattr(workspace, name)


def _list_versions(workspace: Workspace, table: str) -> None:
    """List a table's commit history."""
    for commit in _table(workspace, table).commits():
        print(*commit, sep="\t")


def _restore_table(workspace: Workspace, table: str, version: int) -> None:
    """Restore a table to an earlier version; version 0 is the input table."""
    _table(workspace, table).restore(version)


def _list_superseded_versions(workspace: Workspace) -> None:
    """List the table, version, bytes and folder of each output version older than its backup. Read-only."""
    for entry in backups.find_superseded_versions(workspace):
        print(*entry, sep="\t")


def _expire_versions(workspace: Workspace) -> None:
    """Expire the superseded versions of every output and print the folders that can be deleted."""
    for folder in backups.expire_versions(workspace):
        print(folder)


def _compact_table(workspace: Workspace, table: str, whole: bool) -> None:
    """Compact partitions that span multiple commits and print the table's data folders."""
    versioned_table = _table(workspace, table)
    if whole:
        versioned_table.compact()
    else:
        versioned_table.compact_partitions()
    print(*versioned_table.folders(), sep="\n")


_OPTIONS = {
    "mode": (
        "--mode",
        {
            "type": _parse_mode,
            "required": True,
            "help": "0 or ratings, 1 or reviews, 2 or combined",
        },
    ),
    "snapshot_date": (
        "--date",
        {
            "type": date.fromisoformat,
            "required": True,
            "help": "the run date, YYYY-MM-DD",
        },
    ),
    "page_depth": (
        "--depth",
        {
            "type": int,
            "default": MAX_PAGE_DEPTH,
            "help": "review pages per star, 1 to 5",
        },
    ),
    "dates": (
        "--date",
        {
            "type": date.fromisoformat,
            "action": "append",
            "help": "a date to load (default: all)",
        },
    ),
    "previous_refresh": (
        "--since",
        {
            "type": date.fromisoformat,
            "required": True,
            "help": "the last refresh's date",
        },
    ),
    "keep_dates": (
        "--keep-dates",
        {"type": int, "default": 2, "help": "how many dates keep all their pages"},
    ),
    "whole": (
        "--whole",
        {
            "action": "store_true",
            "help": "rewrite everything as one self-contained version",
        },
    ),
    "stream": ("--job", {"choices": list(_STREAMING_JOBS), "required": True}),
    "interval": (
        "--interval",
        {"help": "keep running, e.g. '1 minute' (default: stop once caught up)"},
    ),
    "files_per_batch": (
        "--files-per-batch",
        {"type": int, "help": "the most files that a micro-batch reads"},
    ),
    "table": (
        "--table",
        {"choices": ["history", "reviews", "pages"], "required": True},
    ),
    "version": ("--version", {"type": int, "required": True}),
}

# Maps each command to its handler and the options passed to it as keyword arguments after the workspace.
_JOBS: dict[str, tuple[Callable[..., DataFrame | None], list[str]]] = {
    "run": (runs.run, ["mode", "snapshot_date", "page_depth"]),
    "run-strict": (_run_strict, ["mode", "snapshot_date", "page_depth"]),
    "refresh-due": (
        targeting.refresh_due_products,
        ["snapshot_date", "previous_refresh", "page_depth"],
    ),
    "dispatch": (dispatch.dispatch, []),
    "resume": (recovery.resume_ratings, []),
    "backfill": (recovery.backfill_ratings, []),
    "load-catalog": (intake.load_catalog, []),
    "reconcile": (intake.reconcile_products, []),
    "new-products": (intake.list_new_products, []),
    "list-due-requests": (
        targeting.list_due_requests,
        ["snapshot_date", "previous_refresh", "page_depth"],
    ),
    "list-requests": (intake.list_requests, ["page_depth"]),
    "list-refetches": (exports.list_refetches, ["snapshot_date"]),
    "ingest": (intake.ingest_captures, []),
    "retain": (retention.retain_pages, ["keep_dates", "dates"]),
    "compact-pages": (page_archive.compact_pages, []),
    "import-workbook": (migration.adopt_workbook, []),
    "migrate": (migration.migrate, ["snapshot_date"]),
    "merge-workbook": (intake.merge_workbook, []),
    "archive": (archive.archive_reviews, ["dates"]),
    "rating-report": (exports.export_rating_report, []),
    "export-workbook": (exports.export_workbook, []),
    "review-report": (exports.export_review_report, []),
    "rating-periods": (exports.compact_history, []),
    "repair-history": (exports.repair_history, []),
    "stream": (_run_stream, ["stream", "interval", "files_per_batch"]),
    "versions": (_list_versions, ["table"]),
    "restore": (_restore_table, ["table", "version"]),
    "rollback": (backups.restore_backups, []),
    "superseded": (_list_superseded_versions, []),
    "expire": (_expire_versions, []),
    "compact": (_compact_table, ["table", "whole"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starledger", description="Track product ratings and critical reviews."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, summary: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.add_argument(
            "--data",
            required=True,
            help="the folder that holds the inputs as <table>.parquet",
        )
        command.add_argument(
            "--input",
            type=_parse_table_path,
            action="append",
            default=[],
            metavar="NAME=PATH",
            help="read one input from elsewhere; an empty PATH stands for an empty table",
        )
        command.add_argument(
            "--master", help="the Spark master, if spark-submit has not set one"
        )
        command.add_argument(
            "--show",
            type=int,
            default=10,
            metavar="ROWS",
            help="how many result rows to print",
        )
        return command

    for name, (job, options) in _JOBS.items():
        command = add_command(name, job.__doc__.splitlines()[0].replace("``", ""))
        command.add_argument(
            "--output",
            required=True,
            help="the folder that holds the tracker's written tables",
        )
        page_source = command.add_mutually_exclusive_group()
        page_source.add_argument(
            "--stored-pages",
            action="store_true",
            help="read pages from the store of ingest and retain",
        )
        page_source.add_argument(
            "--kept-pages",
            action="store_true",
            help="read pages from the output of compact-pages",
        )
        command.add_argument(
            "--base-query",
            default=DEFAULT_LAYOUT.base_query,
            help=f"what follows {URL_MARKER} in a url",
        )
        command.add_argument(
            "--star-slugs",
            type=_parse_star_slugs,
            default=DEFAULT_LAYOUT.star_slugs,
            help="the star filters",
        )
        for option in options:
            flag, kwargs = _OPTIONS[option]
            command.add_argument(flag, dest=option, **kwargs)

    query = add_command("query", "Run a named query with its standard parameters.")
    query.add_argument(
        "name",
        choices=list(get_all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "--output",
        help="a tracker's output folder, to query its current history and reviews",
    )
    query.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder as Parquet",
    )
    return parser


def _run_job(args: argparse.Namespace) -> DataFrame | None:
    spark = build_session(args.master)
    inputs = InputTables(spark, args.data, **dict(args.input))
    if args.command == "query":
        tables = (
            Workspace(inputs, args.output).current_tables() if args.output else inputs
        )
        result = get_all_queries()[args.name](spark, tables)
        if args.save:
            result.write.parquet(args.save)
            return spark.read.parquet(args.save)
        return result
    job, options = _JOBS[args.command]
    base_query = args.base_query.removeprefix(URL_MARKER)
    layout = replace(DEFAULT_LAYOUT, base_query=base_query, star_slugs=args.star_slugs)
    if args.stored_pages:
        inputs = inputs.with_tables(
            captures=intake.page_store(Workspace(inputs, args.output)).read_unmerged()
        )
    if args.kept_pages:
        inputs = inputs.with_tables(
            captures=page_archive.read_compacted_captures(
                Workspace(inputs, args.output)
            )
        )
    workspace = Workspace(inputs, args.output, layout)
    return job(workspace, **{option: getattr(args, option) for option in options})


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 if the job rejects its input."""
    args = _build_parser().parse_args(argv)
    try:
        result = _run_job(args)
    except ValueError as error:
        print(f"starledger: {error}", file=sys.stderr)
        return 1
    if result is not None and args.show:
        result.show(args.show)
    return 0
