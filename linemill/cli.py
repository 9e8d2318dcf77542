"""Command-line interface. Exits with 0 on success, 1 on job failure and 2 on a usage error."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

import linemill
from linemill.jobs import champions, counts, exports, indexes, ingest, sketches, upserts
from linemill.jobs.deliveries import get_merged_dates
from linemill.operators.ordering import limit_rows
from linemill.operators.routing import RoutingRules
from linemill.plans import named_queries
from linemill.session import build_session
from linemill.sources import catalog
from linemill.sources.archive import (
    archive_delivery,
    is_delivered_on,
    delivery_path,
    read_archive,
)
from linemill.sources.text import read_lines
from linemill.storage.filesystem import FileSystem
from linemill.storage.versioned import VersionedTable
from linemill.streaming import comments, summaries
from linemill.streaming.batches import (
    run_available_now,
    watch_line_table,
    watch_text_files,
)

# Table kind -> (update job, table reader).
_TABLES = {
    "typed-comments": (ingest.ingest_comments, ingest.read_ingested),
    "typed-players": (ingest.ingest_players, ingest.read_ingested),
    "user-activity": (upserts.merge_user_activity, upserts.read_user_activity),
    "current-comments": (upserts.upsert_comments, upserts.read_current_comments),
    "roster": (upserts.upsert_roster, upserts.read_roster),
    "token-index": (indexes.index_tokens, indexes.read_token_index),
    "monthly-users": (sketches.sketch_monthly_users, sketches.estimate_monthly_users),
}

# Stream kind -> (streaming job, result reader, one source reader per input).
_STREAMS = {
    "token-counts": (
        summaries.keep_token_counts,
        summaries.read_token_counts,
        [watch_text_files],
    ),
    "live-activity": (
        summaries.keep_user_activity,
        summaries.read_user_activity,
        [watch_text_files],
    ),
    "champion-report": (
        summaries.keep_champion_report,
        summaries.read_champion_report,
        [watch_text_files, read_lines],
    ),
    "hourly-activity": (
        summaries.keep_hourly_activity,
        summaries.read_hourly_activity,
        [watch_line_table],
    ),
    "distinct-comments": (
        comments.keep_distinct_comments,
        comments.read_distinct_comments,
        [watch_text_files],
    ),
    "reputable-comments": (
        comments.keep_reputable_comments,
        comments.read_reputable_comments,
        [watch_line_table, read_archive],
    ),
    "first-week-comments": (
        comments.keep_first_week_comments,
        comments.read_first_week_comments,
        [watch_line_table, watch_line_table],
    ),
}

_READERS = {kind: reader for kind, (_, reader, *_) in (_TABLES | _STREAMS).items()} | {
    "quarantine": ingest.read_quarantine,
    "set-aside": summaries.read_set_aside,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = vars(_build_parser().parse_args(argv))
    job, master, spark_conf = (args.pop(name) for name in ("job", "master", "conf"))
    logging.basicConfig(format="linemill: %(message)s")
    logging.getLogger("linemill").setLevel(logging.INFO)
    try:
        job(build_session(master, dict(spark_conf)), **args)
    except (OSError, ValueError, PySparkException, Py4JJavaError) as error:
        print(f"linemill: {error}", file=sys.stderr)
        return 1
    return 0


def join_warehouse(
    spark: SparkSession, database: str, output: str, small_side: str | None
) -> None:
    """Join the champion and player warehouse tables and write country counts as sorted text."""
    broadcast_side = {"champions": "dimension", "players": "facts"}.get(small_side)
    champions.write_country_counts(
        champions.count_in_warehouse(spark, database, broadcast_side), output
    )


def load_external(
    spark: SparkSession, table: str, columns: str, location: str, inputs: str | None
) -> None:
    """Create an external table over delimited files, and optionally load more files into it."""
    catalog.create_delimited_table(spark, table, columns.split(","), location)
    if inputs:
        catalog.load_table(spark, table, inputs)


def preview_table(spark: SparkSession, table: str, rows: int) -> None:
    """Print a few rows of a catalog table."""
    limit_rows(catalog.scan_table(spark, table), rows).show(rows, truncate=False)


def merge_counts(spark: SparkSession, saved: Sequence[str], output: str) -> None:
    """Merge saved token counts into a single sorted output."""
    counts.merge_token_counts(
        spark, {str(i): path for i, path in enumerate(saved)}, output
    )


def route_players(spark: SparkSession, inputs: str, output: str, outputs: int) -> None:
    """Partition raw player lines into numbered folders by the first letter of their nationality."""
    routing = RoutingRules(counts.FIRST_LETTER_RULES, outputs)
    exports.export_routed_players(read_lines(spark, inputs), output, routing)


def sort_comments(spark: SparkSession, archive: str, output: str) -> None:
    """Export the user and line id of every archived comment, globally sorted across files."""
    exports.export_comments_by_user(read_archive(spark, archive), output)


def list_unused(spark: SparkSession, table: str) -> None:
    """Print the unused folders of a versioned table without deleting them."""
    for folder in VersionedTable(spark, table).unused_folders():
        print(folder)


def update_table(spark: SparkSession, kind: str, archive: str, table: str) -> None:
    """Incrementally update a versioned table from the deliveries in an archive."""
    job, _ = _TABLES[kind]
    lines_df = read_archive(spark, archive)
    merged_dates = get_merged_dates(VersionedTable(spark, table).notes)
    # Archived deliveries are immutable, so dates that are already merged can be skipped.
    if merged_dates and FileSystem(spark, archive).exists(
        delivery_path(archive, merged_dates[0])
    ):
        lines_df = lines_df.filter(~is_delivered_on(merged_dates))
    job(lines_df, table)


def run_stream(
    spark: SparkSession,
    kind: str,
    inputs: Sequence[str],
    folder: str,
    every: str | None,
    max_files: int | None,
) -> None:
    """Run a streaming job that updates a table as files arrive in the input folders."""

    def read_source(reader: Callable[..., DataFrame], path: str) -> DataFrame:
        is_streaming = reader in (watch_text_files, watch_line_table)
        return reader(spark, path, max_files) if is_streaming else reader(spark, path)

    job, _, source_readers = _STREAMS[kind]
    if len(inputs) != len(source_readers):
        raise ValueError(
            f"the {kind} stream takes {len(source_readers)} input(s), not {len(inputs)}"
        )
    writer = job(*map(read_source, source_readers, inputs), folder)
    if every:
        writer.trigger(processingTime=every).start().awaitTermination()
    else:
        run_available_now(writer)


def show_table(spark: SparkSession, kind: str, path: str, output: str | None) -> None:
    """Show a table written by an update or a stream, or export it as plain Parquet."""
    _write_or_show(_READERS[kind](spark, path), output)


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> None:
    """Run a named query on a folder of tables."""
    _write_or_show(named_queries()[name](spark, data_dir), output)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        with FileSystem(df.sparkSession, output).publishing(output) as staging_path:
            df.write.parquet(staging_path)
    else:
        df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linemill", description=linemill.__doc__)
    parser.add_argument("--master", help="Spark master URL")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(job), description=_get_doc_summary(job)
        )
        subparser.set_defaults(job=job)
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        if "strict" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--lenient",
                dest="strict",
                action="store_false",
                help="skip malformed lines",
            )
        return subparser

    join_args = ("champions", "players", "output")
    add_command("token-count", counts.count_tokens, "inputs", "output")
    add_command("user-activity", counts.summarise_users, "inputs", "output")
    add_command("nationality-count", counts.count_nationalities, "inputs", "output")
    add_command("champion-lookup", champions.lookup_champions, *join_args)
    add_command("champion-report", champions.report_champions, *join_args)

    train_parser = add_command("bloom-train", champions.train_filter, "inputs")
    train_parser.add_argument(
        "members", type=int, help="expected number of distinct keys"
    )
    train_parser.add_argument(
        "rate", type=float, help="false-positive rate, such as 0.01"
    )
    train_parser.add_argument("destination")
    add_command("bloom-join", champions.count_with_filter, "bloom_filter", *join_args)

    load_parser = add_command(
        "warehouse-load", champions.load_warehouse, "champions", "players", "database"
    )
    load_parser.add_argument("--location", help="folder for a new database")
    join_parser = add_command("warehouse-join", join_warehouse, "database", "output")
    join_parser.add_argument(
        "--small-side", choices=["champions", "players"], help="side to broadcast"
    )

    external_parser = add_command("external-load", load_external, "table")
    external_parser.add_argument(
        "columns", help="names of the fields, separated by commas"
    )
    external_parser.add_argument("location")
    external_parser.add_argument("inputs", nargs="?")
    preview_parser = add_command("preview", preview_table, "table")
    preview_parser.add_argument("--rows", type=int, default=5, help="default: 5")

    merge_parser = add_command("token-merge", merge_counts)
    merge_parser.add_argument("saved", nargs="+", help="output folders of token-count")
    merge_parser.add_argument("output")

    route_parser = add_command("route-players", route_players, "inputs", "output")
    route_parser.add_argument(
        "--outputs", type=int, default=3, help="number of folders; default: 3"
    )
    add_command("sort-comments", sort_comments, "archive", "output")

    archive_parser = add_command("archive", archive_delivery, "inputs", "archive")
    archive_parser.add_argument(
        "delivered_on", type=date.fromisoformat, help="as YYYY-MM-DD"
    )

    update_parser = add_command("update", update_table)
    update_parser.add_argument("kind", choices=_TABLES)
    update_parser.add_argument("archive")
    update_parser.add_argument("table")
    add_command("unused-folders", list_unused, "table")

    stream_parser = add_command("stream", run_stream)
    stream_parser.add_argument("kind", choices=_STREAMS)
    stream_parser.add_argument(
        "inputs", nargs="+", help="folder to watch, then any to join it with"
    )
    stream_parser.add_argument(
        "folder", help="folder for the tables and the checkpoint"
    )
    stream_parser.add_argument(
        "--every", help='keep running, such as "10 minutes"; default: catch up'
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="files per batch; default: all that are new"
    )

    output_help = "new Parquet folder; default: print some rows"
    show_parser = add_command("show", show_table)
    show_parser.add_argument("kind", choices=_READERS)
    show_parser.add_argument("path")
    show_parser.add_argument("--output", help=output_help)

    query_subparsers = add_command("query", run_query).add_subparsers(
        required=True, dest="name", metavar="name"
    )
    for name, query_func in sorted(named_queries().items()):
        query_parser = query_subparsers.add_parser(
            name, help=_get_doc_summary(query_func).replace("%", "%%")
        )
        query_parser.add_argument("data_dir")
        query_parser.add_argument("--output", help=output_help)
    return parser


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
