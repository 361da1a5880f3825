"""The command line: ``python -m threadtally <command> ...``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from threadtally.jobs import collect, erase, maintain, merge, publish
from threadtally.operators.listing import list_rows
from threadtally.operators.thread_documents import PART_SIZE
from threadtally.operators.timeline import Cursor, get_archive_status, count_table_rows
from threadtally.plans.catalog import get_named_queries
from threadtally.schemas import ENTITIES, REPLY
from threadtally.session import build_session
from threadtally.sources.archive import Archive, load_table, load_tables
from threadtally.sources.dumps import DUMP_FORMATS, read_dump
from threadtally.sources.landing import FILES_PER_BATCH, Landing
from threadtally.sources.tables import Table
from threadtally.streaming import activity, ingest, monitors, threads

MAX_DISPLAY_ROWS = 40


def _pair(text: str) -> tuple[str, str]:
    left, right = text.split("=", 1)
    return left, right


def _instant(text: str) -> datetime:
    """An ISO time, in UTC unless it names a zone."""
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


_PAIR_OPTION_KWARGS = {"action": "append", "default": [], "type": _pair}
_OPTIONS = {
    "landing": {
        "required": True,
        "help": "folder in which responses and write logs land",
    },
    "archive": {"required": True, "help": "archive folder"},
    "output": {"required": True, "help": "folder to write to"},
    "checkpoint": {"required": True, "help": "folder for the stream's progress"},
    "base": {"help": "export folder whose tables the archive starts from"},
    "format": {
        "choices": DUMP_FORMATS,
        "default": "parquet",
        "help": "format of the dump",
    },
    "rename": {**_PAIR_OPTION_KWARGS, "metavar": "OLD=NEW", "help": "column to rename"},
    "key": {
        **_PAIR_OPTION_KWARGS,
        "metavar": "USUAL=SENT",
        "help": "JSON key that the service names otherwise",
    },
    "before": {
        "type": _instant,
        "help": "time of the cursor (default: start at the newest post)",
    },
    "before-id": {
        "type": int,
        "help": "post id of the cursor, for posts that share its time",
    },
    "cutoff": {
        "type": _instant,
        "help": "models learn from what lies before this time",
    },
    "zone": {"help": "the reader's time zone"},
    "part-size": {
        "type": int,
        "default": PART_SIZE,
        "help": "most replies per document",
    },
    "as-of": {
        "type": date.fromisoformat,
        "help": "report date (default: today in UTC)",
    },
    "files-per-batch": {
        "type": int,
        "default": FILES_PER_BATCH,
        "help": "most files per feed",
    },
    "fraction": {
        "type": float,
        "default": 0.1,
        "help": "chance of a thread to be chosen",
    },
    "seed": {"type": int, "default": 0, "help": "another seed chooses other threads"},
    "names": {
        "nargs": "+",
        "help": "display names to give a column (default: all, in blocks)",
    },
    "save-to": {
        "help": "folder to write the whole result to, instead of showing its first rows"
    },
}

_ENTITIES = {entity.table: entity for entity in ENTITIES}
_STREAMS = {
    "monthly-activity": activity.stream_monthly_activity,
    "thread-state": threads.stream_thread_state,
    "reply-bursts": threads.stream_reply_bursts,
    "account-cursors": monitors.stream_account_cursors,
    "fetch-health": monitors.stream_fetch_health,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("threadtally").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="threadtally")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[[SparkSession, Namespace], None], *options: str
    ) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for option in options:
            command.add_argument(f"--{option}", **_OPTIONS[option])
        return command

    add(_init, "archive", "base")
    importing = add(_import, "archive", "format", "rename")
    importing.add_argument("table", choices=_ENTITIES)
    importing.add_argument("dump", help="file or folder to read")
    add(_collect, "landing", "archive", "key")
    add(_backfill, "landing", "archive", "key")
    add(_refresh, "landing", "archive", "key")
    add(_ingest, "landing", "archive", "checkpoint", "files-per-batch", "key")
    add(_merge, "archive", "key").add_argument(
        "sources",
        nargs="+",
        type=_pair,
        metavar="KIND=FOLDER",
        help=", ".join(merge.KINDS),
    )
    add(_status, "archive")
    add(_compact, "archive")
    add(_erase, "archive", "output", "format").add_argument(
        "people", help="table with a column id"
    )
    add(_superseded).add_argument("folder")
    add(_sample, "archive", "output", "fraction", "seed")
    add(_report, "archive", "output", "as-of")
    add(_matrix, "archive", "output", "as-of", "names")
    add(_accounts, "landing", "output", "as-of", "key")
    add(_export, "archive", "output", "part-size")
    add(_run, "landing", "archive", "output", "as-of", "key")
    add(_watch, "landing", "output", "files-per-batch").add_argument(
        "stream", choices=_STREAMS
    )
    add(_announce, "landing", "archive", "output", "files-per-batch")
    add(_sql, "archive", "save-to").add_argument("statement")
    query = add(
        _query, "save-to", "as-of", "before", "before-id", "cutoff", "names", "zone"
    )
    query.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="one of %(choices)s"
    )
    query.add_argument("--data", required=True, help="export or archive folder")
    return parser


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create an archive's tables if they are absent."""
    Archive.create(spark, args.archive, args.base)


def _import(spark: SparkSession, args: Namespace) -> None:
    """Add a table dump from another database to an archive."""
    entity = _ENTITIES[args.table]
    renames = dict(args.rename)
    rows = read_dump(spark, args.dump, args.format, entity, renames)
    print(maintain.import_table(rows, entity, args.archive).count(), "rows added")


def _collect(spark: SparkSession, args: Namespace) -> None:
    """Store all landed responses, creating the archive if it is absent."""
    collect.collect_archive(spark, args.landing, args.archive, dict(args.key))


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Add the landed posts that are older than the archive, with their replies and users."""
    _show(
        count_table_rows(
            collect.resume_backfill(spark, args.landing, args.archive, dict(args.key))
        )
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge all landed responses into an archive and count what changed."""
    tables = collect.refresh_archive(spark, args.landing, args.archive, dict(args.key))
    rows = list_rows(tables, "change")
    _show(rows.groupBy("table_name", "change").count().orderBy("table_name", "change"))


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream the responses that have landed since the last run into an archive, with progress."""
    folders = (args.landing, args.archive, args.checkpoint)
    options = {"keys": dict(args.key), "progress_dir": f"{args.checkpoint}/progress"}
    ingest.ingest_stream(
        spark, *folders, args.files_per_batch, **options
    ).awaitTermination()


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge archives, responses and write logs, the later source winning, and count conflicts."""
    sources = [merge.Source(*source) for source in args.sources]
    tables = merge.merge_collections(spark, sources, args.archive, dict(args.key))
    groups = ["table_name", "source", "conflict"]
    _show(list_rows(tables, *groups[1:]).groupBy(groups).count().orderBy(groups))


def _status(spark: SparkSession, args: Namespace) -> None:
    """Show an archive's size, time range and resume cursor."""
    _show(get_archive_status(load_tables(spark, args.archive)))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite an archive's tables as their current rows."""
    summary = maintain.compact_archive(spark, args.archive)
    _show(summary.groupBy("table_name").sum("n_rows", "n_replaced"))


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Write an archive's successor, without the listed users and all that they wrote."""
    people = spark.read.load(args.people, args.format, header=True, mode="FAILFAST")
    erase.erase_users(people, args.archive, args.output)
    print(
        f"Use {args.output} from now on. {args.archive} still holds the erased rows: delete it."
    )


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List what is no longer read in an archive or output folder."""
    for path in maintain.superseded_paths(spark, args.folder):
        print(path)


def _sample(spark: SparkSession, args: Namespace) -> None:
    """Write a repeatable part of an archive, in whole threads, as another archive."""
    sample = maintain.sample_archive(
        spark, args.archive, args.output, args.fraction, args.seed
    )
    _show(count_table_rows(sample))


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write the monthly report and print where its Parquet files are."""
    publish.publish_report(spark, args.archive, args.output, args.as_of)
    print(*Table(spark, args.output).paths())


def _matrix(spark: SparkSession, args: Namespace) -> None:
    """Write the monthly report as a wide table, with its legend."""
    publish.publish_matrix(spark, args.archive, args.output, args.names, args.as_of)


def _accounts(spark: SparkSession, args: Namespace) -> None:
    """Write the monthly counts of each collected account's own timeline."""
    publish.publish_account_reports(
        spark, args.landing, args.output, args.as_of, dict(args.key)
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write every thread as nested JSON documents and print where they are."""
    publish.export_threads(spark, args.archive, args.output, args.part_size)
    print(*Table(spark, args.output).paths())


def _run(spark: SparkSession, args: Namespace) -> None:
    """Collect and report in one go."""
    folders = (args.landing, args.archive, args.output)
    publish.collect_and_report(spark, *folders, args.as_of, dict(args.key))
    print(*Table(spark, args.output).paths())


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Bring a stream's table up to date with the files that have landed."""
    landing = Landing(spark, args.landing, args.files_per_batch)
    _STREAMS[args.stream](landing, args.output).awaitTermination()


def _announce(spark: SparkSession, args: Namespace) -> None:
    """Append the logged replies that neither the archive nor an earlier run has seen."""
    landing = Landing(spark, args.landing, args.files_per_batch)
    stored = load_table(spark, args.archive, REPLY)
    threads.stream_new_replies(landing, args.output, stored).awaitTermination()


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over an archive's users, posts and replies."""
    Archive(spark, args.archive).create_views()
    _publish_or_show(spark.sql(args.statement), args.save_to)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query."""
    query = get_named_queries()[args.name]
    parameters = inspect.signature(query).parameters
    if args.before_id is not None and args.before is None:
        raise SystemExit("--before-id needs --before")
    options = {
        name: getattr(args, name) for name in ("as_of", "cutoff", "names", "zone")
    }
    options["cursor"] = args.before and Cursor(args.before, args.before_id)
    given = {name: value for name, value in options.items() if value is not None}
    if unused := given.keys() - parameters.keys():
        raise SystemExit(f"{args.name} takes no {', '.join(sorted(unused))}")
    current = {"as_of": datetime.now(UTC).date(), "cursor": None}
    defaults = {name: value for name, value in current.items() if name in parameters}
    _publish_or_show(query(spark, args.data, **defaults | given), args.save_to)


def _publish_or_show(result: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        publish.publish(result, output_dir)
        print(*Table(result.sparkSession, output_dir).paths())
    else:
        _show(result)


def _show(result: DataFrame) -> None:
    result.show(MAX_DISPLAY_ROWS, truncate=False)
