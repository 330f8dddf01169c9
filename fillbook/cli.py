"""Command-line interface. See ``python -m fillbook --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fillbook.jobs import archive, closing, databases, history, intake, journaling
from fillbook.journal.entries import EntryLabels
from fillbook.journal.selections import TradeSelection
from fillbook.markets import DERIVATIVES, MARKETS, SPOT
from fillbook.plans.catalog import named_queries
from fillbook.plans.inputs import LEDGER_PATH_CONF, read_executions
from fillbook.runtime import build_session, session_settings
from fillbook.sinks.tables import AppendTable, MultipartTable
from fillbook.sources.landing import write_to_landing, read_landed_responses
from fillbook.sources.schemas import JOURNAL_ENVELOPE_SCHEMA, TABLE_SCHEMAS
from fillbook.sources.tables import HISTORY_PATH_KEY, read_fills, read_table
from fillbook.streaming import polls, tables
from fillbook.streaming.runner import POLL_INTERVAL

Command = Callable[[SparkSession, argparse.Namespace], object]

VENUES = {"both": MARKETS, "derivatives": DERIVATIVES, "spot": (SPOT,)}
STREAMS = {
    "snapshots": polls.SnapshotStream,
    "changed-trades": polls.ChangedTradeStream,
    "new-fills": polls.NewFillStream,
    "position-changes": tables.PositionChangeStream,
    "inverse-trades": tables.InverseTradeStream,
    "volume-windows": tables.VolumeWindowStream,
    "exit-results": tables.ExitResultStream,
}

_PATH_OPTIONS = {
    "landing": "folder, file or glob of landed JSON Lines responses",
    "tables": "folder of the stored tables",
    "source": "landing folder, or folder of the stored tables, that the stream follows",
    "journal": "folder of the journal's tables",
    "state": "folder in which runs remember what they logged",
    "output": "folder to write to",
}
# Options of the `query` command. Each applies only to queries with a parameter of the same name.
_QUERY_OPTIONS = {
    "symbols": {"nargs": "+", "help": "only these symbols"},
    "symbol": {"help": "only this symbol's positions"},
    "exec_type": {"help": "execution type of inverse fills (Trade)"},
    "side": {"help": "side of spot orders, as the venue spells it"},
    "count": {"type": int, "help": "how many recent orders of each account (5)"},
}
# Options that override a command's input paths, mapped to their session config keys.
_SOURCE_OPTIONS = {"history": HISTORY_PATH_KEY, "ledger": LEDGER_PATH_CONF}


def _run_journal(spark: SparkSession, args: argparse.Namespace) -> None:
    """Journal the new trades in landed polls, once or continuously."""

    def read_latest_version(name: str, path: str) -> DataFrame:
        latest_version = next(MultipartTable(spark, path).parts("version"), None)
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            latest_version.path if latest_version else path
        )

    options = {
        "markets": VENUES[args.venue],
        "labels": _labels(args),
        "accounts": (
            partial(read_latest_version, "trader_accounts", args.accounts)
            if args.accounts
            else None
        ),
        "last_logged": (
            read_latest_version("last_logged", args.last_logged)
            if args.last_logged
            else None
        ),
    }
    if args.follow or args.catch_up:
        stream = polls.JournalStream(
            journaling.Journaler(spark, args.journal, args.state, **options)
        )
        stream.start(args.landing, args.follow, args.max_files).awaitTermination()
    else:
        time_range = {"landed_since": args.landed_since, "until": args.until}
        journaling.run_journal(
            spark, args.landing, args.journal, args.state, **time_range, **options
        )


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the opening trades in the fill history that were never journaled."""
    responses, accounts = (
        read_table(spark, args.tables, name)
        for name in ("journal_responses", "trader_accounts")
    )
    journaling.backfill_journal(
        read_fills(spark, args.tables), responses, args.journal, accounts, _labels(args)
    )


def _run_journal_selected(spark: SparkSession, args: argparse.Namespace) -> None:
    """Journal the trades of one contract type, chosen by instrument, execution type or side."""
    selection = TradeSelection(
        args.contract_type, args.symbols, args.exec_type, args.side, _labels(args)
    )
    journaling.journal_selections(
        spark, read_fills(spark, args.tables), [selection], args.journal
    )


def _run_close_pages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write requests to set the exit price and date on journal pages whose position has closed."""
    responses = read_table(spark, args.tables, "journal_responses")
    databases.close_pages(
        responses, read_executions(spark, args.tables, DERIVATIVES), args.output
    )


def _run_rebuild_state(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the last-logged trade state from the journals."""
    responses, last_logged = (
        read_table(spark, args.tables, name)
        for name in ("journal_responses", "last_logged")
    )
    databases.rebuild_state(
        responses, read_fills(spark, args.tables), last_logged, args.output
    )


def _run_redeliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add undelivered entries to the outbox for accounts that have since connected a database."""
    journaling.JournalTables(
        spark, args.journal, read_table(spark, args.tables, "trader_accounts")
    ).redeliver()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a table incrementally as files land."""
    trigger_interval = None if args.catch_up else args.follow or POLL_INTERVAL
    STREAMS[args.name](spark, args.output).start(
        args.source, trigger_interval
    ).awaitTermination()


def _run_screen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split landed responses into accepted and quarantined ones."""
    intake.screen_responses(spark, args.landing, args.output, args.journals)


def _run_load_feeds(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the records of landed polls into one typed table per feed."""
    intake.load_feeds(
        spark, args.landing, args.output, args.feeds, args.strict, args.landed_since
    )


def _run_merge_fills(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the fills of landed polls into the fill history."""
    responses = read_landed_responses(
        spark, args.landing, landed_since=args.landed_since
    )
    history.merge_fills(responses, read_fills(spark, args.tables), args.output)


def _run_close_days(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge each day's landed polls into the fill history and ledger, and report changed totals."""
    closing.close_days(
        spark,
        args.landing,
        read_fills(spark, args.tables),
        args.output,
        args.landed_since,
    )


def _run_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add landed polls to the daily archive."""
    archive.archive_polls(spark, args.landing, args.output, args.landed_since)


def _run_validate_fills(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine stored fills that have an invalid field."""
    history.quarantine_faulty_fills(spark, read_fills(spark, args.tables), args.output)


def _run_ledger(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build or update the execution ledger."""
    history.update_ledger(
        spark, read_fills(spark, args.tables), args.output, args.landed_since
    )


def _run_read_journals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Flatten landed journal responses into one table with a column per property."""
    databases.read_back_journals(spark, args.landing, args.output)


def _run_export_journals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export each account's latest raw journal as JSON Lines."""
    databases.export_journals(
        read_landed_responses(spark, args.landing, JOURNAL_ENVELOPE_SCHEMA), args.output
    )


def _run_patch_journals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply add, rename and drop patches to the journals."""
    responses, patches = (
        read_table(spark, args.tables, name)
        for name in ("journal_responses", "journal_patches")
    )
    databases.patch_journals(responses, patches, args.output)


def _run_restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore archived responses as JSON Lines landing files so derived tables can be rebuilt."""
    write_to_landing(
        read_table(
            spark,
            args.tables,
            "journal_responses" if args.journals else "poll_responses",
        ),
        args.output,
    )


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small parts of append-only Parquet tables into a few large ones."""
    for table in args.table:
        AppendTable(spark, table).compact()


def _run_obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the parts of output tables that are safe to delete. Deletes nothing."""
    for table in args.table:
        for part in MultipartTable(spark, table).obsolete_parts(args.keep):
            print(part.path)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query, and show its first rows or write all of them as Parquet."""
    result = named_queries()[args.name](
        spark, args.tables, **_get_query_arguments(args)
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _get_query_arguments(args: argparse.Namespace) -> dict[str, object]:
    return {
        name: value
        for name in _QUERY_OPTIONS
        if (value := getattr(args, name)) is not None
    }


def _labels(args: argparse.Namespace) -> EntryLabels:
    return EntryLabels(args.market, args.exchange)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_seconds(text: str) -> timedelta:
    if float(text) <= 0:
        raise ValueError(text)
    return timedelta(seconds=float(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "fillbook", description="Trade journals and trading analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    parser.add_argument(
        "--quiet", action="store_true", help="do not log the rows written to each table"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        run=None
    )

    def add_command(
        name: str, handler: Command, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_PATH_OPTIONS[option]
            )
        return subparser

    journal = add_command("journal", _run_journal, "landing", "journal", "state")
    journal.add_argument("--venue", choices=VENUES, default="both")
    journal.add_argument(
        "--accounts",
        help="Parquet table of each account's database; turns the outbox on",
    )
    journal.add_argument(
        "--last-logged",
        help="the state to begin with: Parquet, or as rebuild-state left it",
    )
    journal.add_argument(
        "--max-files",
        type=int,
        help="most files in one batch of --catch-up or --follow",
    )
    stream = add_command("stream", _run_stream, "source", "output")
    stream.add_argument("name", choices=STREAMS)
    for subparser in (journal, stream):
        mode_group = subparser.add_mutually_exclusive_group()
        mode_group.add_argument(
            "--catch-up",
            action="store_true",
            help="read the files not read yet, then stop",
        )
        mode_group.add_argument(
            "--follow",
            type=_parse_seconds,
            nargs="?",
            const=POLL_INTERVAL,
            metavar="SECONDS",
            help="keep running (300)",
        )
        if subparser is journal:
            mode_group.add_argument(
                "--until",
                type=_parse_timestamp,
                help="leave later polls to the next run (ISO time, UTC)",
            )

    backfill = add_command("backfill", _run_backfill, "tables", "journal")
    journal_selected = add_command(
        "journal-selected", _run_journal_selected, "tables", "journal"
    )
    journal_selected.add_argument(
        "contract_type", choices=[market.contract_type for market in MARKETS]
    )
    journal_selected.add_argument("--symbols", nargs="+", help="only these instruments")
    journal_selected.add_argument(
        "--exec-type",
        default="Trade",
        help="execution type of inverse fills (%(default)s)",
    )
    journal_selected.add_argument(
        "--side", default=SPOT.buy, help="side of spot orders (%(default)s)"
    )
    for subparser in (journal, backfill, journal_selected):
        subparser.add_argument(
            "--market",
            default=EntryLabels().market,
            help="the entries' Market label (%(default)s)",
        )
        subparser.add_argument(
            "--exchange", help="the entries' Exchange label (each trade's venue)"
        )
    close_pages = add_command("close-pages", _run_close_pages, "tables", "output")
    rebuild = add_command("rebuild-state", _run_rebuild_state, "tables", "output")
    add_command("redeliver", _run_redeliver, "tables", "journal")
    screen = add_command("screen", _run_screen, "landing", "output")
    restore = add_command("restore", _run_restore, "tables", "output")
    for subparser in (screen, restore):
        subparser.add_argument(
            "--journals",
            action="store_true",
            help="the responses are from journals, not venues",
        )
    load = add_command("load-feeds", _run_load_feeds, "landing", "output")
    load.add_argument(
        "--feeds", nargs="+", choices=intake.STORED_FEEDS, default=intake.STORED_FEEDS
    )
    load.add_argument(
        "--strict", action="store_true", help="fail on an unreadable spot amount"
    )
    merge = add_command("merge-fills", _run_merge_fills, "landing", "tables", "output")
    close_days = add_command(
        "close-days", _run_close_days, "landing", "tables", "output"
    )
    archive_parser = add_command("archive", _run_archive, "landing", "output")
    validate = add_command("validate-fills", _run_validate_fills, "tables", "output")
    ledger = add_command("ledger", _run_ledger, "tables", "output")
    for subparser in (journal, load, merge, close_days, archive_parser, ledger):
        subparser.add_argument(
            "--landed-since",
            type=_parse_timestamp,
            help="skip what landed earlier (ISO time, UTC)",
        )
    add_command("read-journals", _run_read_journals, "landing", "output")
    add_command("export-journals", _run_export_journals, "landing", "output")
    add_command("patch-journals", _run_patch_journals, "tables", "output")
    query = add_command("query", _run_query, "tables")
    query.add_argument("name", choices=named_queries(), metavar="NAME")
    query.add_argument("--output", help="new folder to write the result to")
    for name, kwargs in _QUERY_OPTIONS.items():
        query.add_argument(f"--{name.replace('_', '-')}", **kwargs)
    for subparser in (query, close_pages):
        subparser.add_argument(
            "--ledger",
            help="read executions from this ledger, which is faster than from the fills",
        )
    for subparser in (
        backfill,
        journal_selected,
        close_pages,
        rebuild,
        validate,
        ledger,
        query,
    ):
        subparser.add_argument(
            "--history",
            help="read fills from this output of merge-fills, not from the stored tables",
        )
    add_command("compact", _run_compact).add_argument(
        "table", nargs="+", help="folder of an output table"
    )
    obsolete = add_command("obsolete", _run_obsolete)
    obsolete.add_argument("table", nargs="+", help="folder of an output table")
    obsolete.add_argument(
        "--keep", type=int, default=2, help="how many whole versions stay readable (2)"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, reusing the active Spark session if there is one."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.run is _run_journal
        and args.landed_since
        and (args.follow or args.catch_up)
    ):
        parser.error(
            "--landed-since is for scheduled runs; a stream knows which files it has read"
        )
    if args.run is _run_query:
        for name in (
            _get_query_arguments(args).keys()
            - inspect.signature(named_queries()[args.name]).parameters.keys()
        ):
            parser.error(f"{args.name} takes no --{name.replace('_', '-')}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fillbook").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    if args.run is None:
        for name, query in named_queries().items():
            print(f"{name:28}{query.__doc__}")
        return
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )
    source_overrides = {
        conf_key: path
        for name, conf_key in _SOURCE_OPTIONS.items()
        if (path := getattr(args, name, None))
    }
    with session_settings(spark, source_overrides):
        args.run(spark, args)
