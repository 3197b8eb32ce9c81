"""Run the monthly close, backfill or reconcile score histories, index a query library, or run a named query."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from mainbank.jobs.close import backfill, close_month
from mainbank.jobs.reconcile import TOLERANCE, reconcile_scores
from mainbank.jobs.stored_scores import summarize_history
from mainbank.library.files import read_library
from mainbank.library.indexes import publish_indexes, refresh_indexes
from mainbank.library.markdown import NOTICE
from mainbank.model import DEFAULT_MODEL, Model
from mainbank.periods import month_range
from mainbank.registry import QUERY_PACKAGES, discover_queries
from mainbank.session import build_session
from mainbank.sinks import ScoreTable
from mainbank.sources import Sources


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On invalid configuration or an invalid source, print an error and exit with status 2."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("mainbank").setLevel(logging.INFO)
    try:
        args.run(args)
    except ValueError as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")


def _run_close(args: Namespace) -> None:
    """Score the month before the run date, if a close is due that day."""
    close_month(
        _load_sources(args), args.run_date, _open_score_table(args), _model(args)
    )


def _run_backfill(args: Namespace) -> None:
    """Close every month that is due in a range of run dates, resuming an interrupted backfill."""
    table = _open_score_table(args)
    backfill(
        _load_sources(args),
        args.first_run,
        args.last_run,
        table,
        _model(args),
        args.periods_per_pass,
        args.rebuild,
    )


def _run_history(args: Namespace) -> None:
    """Summarize each customer's stored scores over a range of periods."""
    table = _open_score_table(args)
    if table.location:
        table.create()
    _write_or_show(
        summarize_history(table.read(args.first, args.last), _model(args)), args
    )


def _run_reconcile(args: Namespace) -> None:
    """Compare two stored score tables column by column and write out the differences."""
    old_table, new_table = (
        ScoreTable.existing(build_session(), location)
        for location in (args.old, args.new)
    )
    _write_or_show(
        reconcile_scores(
            old_table, new_table, args.first, args.last, args.target, args.tolerance
        ),
        args,
    )


def _run_index_library(args: Namespace) -> None:
    """Build Markdown indexes for a directory of SQL files and all its subdirectories."""
    root = f"{args.folder}/{args.subtree}" if args.subtree else args.folder
    if args.write_files:
        publish_indexes(build_session(), root, args.target, args.notice)
    else:
        refresh_indexes(read_library(build_session(), root), args.target, args.notice)


def _run_query(args: Namespace) -> None:
    """Run a named query."""
    query = discover_queries().get(args.name)
    if query is None:
        raise ValueError(
            f"there is no query {args.name}; the list command shows them all"
        )
    options = {
        "period": args.period,
        "periods": args.periods and month_range(*args.periods),
        "run_date": args.run_date,
        "target": args.target,
        "scores": args.scores,
        "end_of_feed": args.end_of_feed,
        "model": args.model and _model(args),
    }
    query_kwargs = {name: value for name, value in options.items() if value is not None}
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise ValueError(f"{args.name} takes no {', '.join(sorted(unsupported))}")
    _write_or_show(query(build_session(), args.sources, **query_kwargs), args)


def _list_queries(_: Namespace) -> None:
    """List the named queries."""
    lines = []
    for package in QUERY_PACKAGES:
        summaries = {
            name: inspect.getdoc(query).splitlines()[0]
            for name, query in discover_queries(package).items()
        }
        lines += [
            f"{package}\n",
            *(f"  {name:32}{summary}\n" for name, summary in summaries.items()),
        ]
    print("".join(lines), end="")


def _load_sources(args: Namespace) -> Sources:
    spark, fallback_sources = build_session(), None
    if args.database:
        fallback_sources = Sources.from_catalog(spark, args.database)
    elif args.sources:
        fallback_sources = Sources.from_folder(spark, args.sources)
    source_map = (
        json.loads(args.source_map.read_text(encoding="utf-8"))
        if args.source_map
        else {}
    )
    return Sources.from_places(
        spark, source_map | dict(args.source), fallback_sources
    ).checked(spark)


def _open_score_table(args: Namespace) -> ScoreTable:
    return ScoreTable(build_session(), args.table, args.location)


def _model(args: Namespace) -> Model:
    return (
        DEFAULT_MODEL.changed(json.loads(args.model.read_text(encoding="utf-8")))
        if args.model
        else DEFAULT_MODEL
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)


def _build_parser() -> ArgumentParser:
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    sources, table, model, output = (ArgumentParser(add_help=False) for _ in range(4))
    source_group = sources.add_mutually_exclusive_group()
    source_group.add_argument(
        "--sources", help="folder with a <name>.parquet for each source"
    )
    source_group.add_argument(
        "--database", help="catalog database with a table or view for each source"
    )
    sources.add_argument(
        "--source",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "PLACE"),
        help="read one source from a catalog table or view, or from a Parquet path; may be repeated",
    )
    sources.add_argument(
        "--source-map",
        type=Path,
        help="JSON file with the place and renamed columns of each source",
    )
    table.add_argument("--table", required=True, help="catalog name of the score table")
    table.add_argument(
        "--location",
        help="folder of the score table, if not in the catalog's warehouse",
    )
    model.add_argument(
        "--model", type=Path, help="JSON file with changes to the default model"
    )
    output.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )

    parser = ArgumentParser(prog="mainbank", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("close", _run_close, sources, table, model).add_argument(
        "--run-date", required=True, **date_kwargs
    )

    backfill_cmd = add_command("backfill", _run_backfill, sources, table, model)
    backfill_cmd.add_argument("--first-run", required=True, **date_kwargs)
    backfill_cmd.add_argument("--last-run", required=True, **date_kwargs)
    backfill_cmd.add_argument(
        "--rebuild",
        action="store_true",
        help="also score the periods that are finished already",
    )
    backfill_cmd.add_argument(
        "--periods-per-pass",
        type=int,
        default=6,
        help="periods that share one scan of the sources",
    )

    history_cmd = add_command("history", _run_history, table, model, output)
    history_cmd.add_argument("--first", required=True, **date_kwargs)
    history_cmd.add_argument("--last", required=True, **date_kwargs)

    reconcile_cmd = add_command("reconcile", _run_reconcile, output)
    reconcile_cmd.add_argument(
        "--old", required=True, help="folder or catalog name of the earlier score table"
    )
    reconcile_cmd.add_argument(
        "--new",
        required=True,
        help="folder or catalog name of the table that should replace it",
    )
    reconcile_cmd.add_argument("--first", required=True, **date_kwargs)
    reconcile_cmd.add_argument("--last", required=True, **date_kwargs)
    reconcile_cmd.add_argument(
        "--target", required=True, help="folder for the table of differences"
    )
    reconcile_cmd.add_argument(
        "--tolerance",
        type=float,
        default=TOLERANCE,
        help="doubles this close count as equal",
    )

    index_cmd = add_command("index-library", _run_index_library)
    index_cmd.add_argument(
        "--folder", required=True, help="the library, or a checkout that holds it"
    )
    index_cmd.add_argument(
        "--subtree", help="index only this directory of the checkout, such as QUERIES"
    )
    index_cmd.add_argument(
        "--target", required=True, help="folder for the table of publishing actions"
    )
    index_cmd.add_argument(
        "--write-files",
        action="store_true",
        help="also write the indexes into the checkout",
    )
    index_cmd.add_argument(
        "--notice", default=NOTICE, help="text shown for a malformed file"
    )

    query_cmd = add_command("query", _run_query, model, output)
    query_cmd.add_argument("name")
    query_cmd.add_argument(
        "--sources", required=True, help="folder with a <name>.parquet for each source"
    )
    query_cmd.add_argument("--period", **date_kwargs)
    query_cmd.add_argument(
        "--periods", nargs=2, help="first and last period", **date_kwargs
    )
    query_cmd.add_argument("--run-date", **date_kwargs)
    query_cmd.add_argument(
        "--target", help="folder for what the query stores; a stream resumes from it"
    )
    query_cmd.add_argument(
        "--scores",
        help="folder or catalog name of a score table for a report or model to start from",
    )
    query_cmd.add_argument(
        "--end-of-feed",
        action=BooleanOptionalAction,
        help="whether the wallet's messages have ended",
    )

    add_command("list", _list_queries)
    return parser
