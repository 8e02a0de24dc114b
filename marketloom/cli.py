"""Command-line interface with one subcommand per schedulable job."""

import argparse
import inspect
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from marketloom.jobs import csv_intake, database_copy, order_updates
from marketloom.plans import all_queries, storage
from marketloom.session import build_session
from marketloom.sources.database import Database
from marketloom.sources.dataset import load_parquet_dataset
from marketloom.sources.files import StoragePath
from marketloom.sources.schemas import DatasetError
from marketloom.sources.workspace import store
from marketloom.streaming.catalog import STREAMS, start_stream
from marketloom.streaming.runtime import FILES_PER_BATCH


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 1 if the input or the output path is invalid."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("marketloom").setLevel(logging.INFO)
    try:
        options.action(options)
    except (DatasetError, FileExistsError) as error:
        print(f"marketloom: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="marketloom", description="Marketplace analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, **positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for arg_name, help_text in positional_args.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    data_help = "folder of NAME.parquet tables"
    csv_help = "folder of NAME.csv tables"
    output_help = "where to write"
    add_command("list", _list_queries)

    run_parser = add_command("run", _run_query)
    run_parser.add_argument(
        "query", choices=all_queries(), metavar="query", help="see the list command"
    )
    run_parser.add_argument("data", help=data_help)
    run_parser.add_argument(
        "--output", help="store the result as Parquet instead of showing its start"
    )

    add_command("build-features", _build_features, data=data_help, output=output_help)
    add_command("convert-csv", _convert_csv, csv=csv_help, output=output_help)

    features_parser = add_command(
        "order-features", _build_order_features, csv=csv_help, output=output_help
    )
    features_parser.add_argument(
        "--all-statuses", action="store_true", help="not only delivered orders"
    )
    features_parser.add_argument(
        "--with-distance", action="store_true", help="add distance_km"
    )

    export_parser = add_command(
        "export-database", _export_database, url="JDBC URL", output=output_help
    )
    ingest_parser = add_command(
        "ingest-table", _ingest_table, url="JDBC URL", table="name", output=output_help
    )
    ingest_parser.add_argument(
        "--split-column", help="the column by which the readers share the table"
    )
    for jdbc_parser in (export_parser, ingest_parser):
        jdbc_parser.add_argument(
            "--readers", type=int, default=4, help="connections per table"
        )
        jdbc_parser.add_argument(
            "--properties", type=Path, help="JSON file with user, password and so on"
        )

    records_help = "Parquet table of record_no and csv_text"
    add_command(
        "take-in-reviews", _ingest_reviews, records=records_help, output=output_help
    )
    orders_parser = add_command(
        "take-in-orders", _ingest_orders, records=records_help, output=output_help
    )
    orders_parser.add_argument(
        "--strict", action="store_true", help="fail on an unreadable timestamp"
    )

    updates_help = "Parquet table of order updates"
    add_command(
        "apply-updates",
        _apply_updates,
        data=data_help,
        updates=updates_help,
        output=output_help,
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "landing", help="folder with one subfolder of arriving files per table"
    )
    stream_parser.add_argument(
        "data", help=f"{data_help} to look orders and customers up in"
    )
    stream_parser.add_argument("output", help=output_help)
    stream_parser.add_argument(
        "--interval", help='keep running, with a batch every, say, "1 minute"'
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    return parser


def _list_queries(_: Namespace) -> None:
    """List the built-in queries."""
    print(
        "\n".join(
            f"{name:30}{inspect.getdoc(query)}" for name, query in all_queries().items()
        )
    )


def _run_query(options: Namespace) -> None:
    """Run a built-in query."""
    _write_or_show(
        all_queries()[options.query](build_session(), options.data), options.output
    )


def _build_features(options: Namespace) -> None:
    """Validate a dataset and write its five feature tables, resuming any interrupted build."""
    _write_or_show(
        storage.feature_tables_build(build_session(), options.data, options.output)
    )


def _convert_csv(options: Namespace) -> None:
    """Convert exported CSV tables to typed Parquet tables."""
    csv_intake.convert_csv_tables(build_session(), options.csv, options.output)


def _build_order_features(options: Namespace) -> None:
    """Build the order feature table directly from exported CSV tables."""
    features = csv_intake.build_order_features_from_csv(
        build_session(), options.csv, not options.all_statuses, options.with_distance
    )
    _write_or_show(features, options.output)


def _export_database(options: Namespace) -> None:
    """Export every table of a database as CSV."""
    spark = build_session()
    database = _database_from_options(options)
    _write_or_show(
        database_copy.export_database(spark, database, options.output, options.readers)
    )


def _ingest_table(options: Namespace) -> None:
    """Copy one database table to Parquet."""
    database_copy.ingest_table(
        build_session(),
        _database_from_options(options),
        options.table,
        options.output,
        options.readers,
        options.split_column,
    )


def _ingest_reviews(options: Namespace) -> None:
    """Ingest raw review records into a typed table, quarantining invalid records."""
    csv_intake.ingest_reviews(
        build_session().read.parquet(options.records), options.output
    )


def _ingest_orders(options: Namespace) -> None:
    """Ingest raw order records into a typed table, quarantining invalid records."""
    records = build_session().read.parquet(options.records)
    csv_intake.ingest_orders(records, options.output, options.strict)


def _apply_updates(options: Namespace) -> None:
    """Merge a batch of order updates into the stored orders and their feature table."""
    spark = build_session()
    dataset = load_parquet_dataset(spark, options.data)
    updates = spark.read.parquet(options.updates)
    order_updates.apply_order_updates(dataset, updates, options.output)


def _run_stream(options: Namespace) -> None:
    """Start or resume a stream. Without an interval, stop after processing all available data."""
    spark = build_session()
    lookups = load_parquet_dataset(spark, options.data)
    stream = start_stream(
        spark,
        options.name,
        options.landing,
        lookups,
        options.output,
        options.interval,
        options.files_per_batch,
    )
    stream.query.awaitTermination()


def _database_from_options(options: Namespace) -> Database:
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    return Database(options.url, properties)


def _write_or_show(df: DataFrame, path: str | None = None) -> None:
    if path:
        store(df, StoragePath(df.sparkSession, path))
    else:
        df.show(100, truncate=40)
