"""Command-line interface: one subcommand per job, plus `query` for named queries.

A TABLE is a folder, or `db:NAME` for a table in the database configured by the `spark.instalake.jdbc.*` settings.
A TOPIC is a folder, or `kafka://HOST:PORT/NAME`.
"""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from instalake import plans, schemas, streaming
from instalake.operators.decisions import DEFAULT_POLICY, Policy
from instalake.operators.messages import KEY_BYTES, MAX_KEY_BYTES
from instalake.operators.pages import DEFAULT_SHOP
from instalake.operators.screening import BLACKLIST_LIMITS, LOG_LIMITS, column_types
from instalake.plans.blacklist.dumps import read_dump_records, run_decoding
from instalake.plans.blacklist.publishing import run_publishing
from instalake.plans.catalog.build import catalog_at, run_catalog_build
from instalake.plans.catalog.upkeep import CATALOG_KEY, run_catalog_upsert
from instalake.plans.crawl.extraction import run_extraction
from instalake.plans.flows.export import run_export
from instalake.plans.lending.requests import (
    ANSWERS_SCHEMA,
    DECIDED_REQUESTS_SCHEMA,
    DecisionOutputs,
    run_decisions,
)
from instalake.session import build_session
from instalake.sources import csv_files
from instalake.sources.database import DatabaseTable, configured_database
from instalake.sources.datasets import stream_parquet
from instalake.sources.quarantine import Quarantine
from instalake.sources.tables import AppendTable, FolderTable, VersionedTable
from instalake.sources.topics import FolderTopic, KafkaTopic, Topic
from instalake.streaming.blacklist import start_distinct_ingest, start_ingest
from instalake.streaming.decisions import Lookups, start_request_decisions
from instalake.streaming.progress import Progress

DATABASE_PREFIX = "db:"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a SparkSession if none is provided."""
    args = build_parser().parse_args(argv)
    args.run(spark or build_session(f"instalake {args.command}"), args)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions with the signature `(spark, data_dir) -> DataFrame`, keyed by name."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                is_query = (
                    list(signature.parameters) == ["spark", "data_dir"]
                    and signature.return_annotation is DataFrame
                )
                if is_query and not name.startswith("_"):
                    queries[name] = function
    return dict(sorted(queries.items()))


def open_table(
    spark: SparkSession, location: str, schema: str, db_column_types: str = ""
) -> AppendTable:
    """Open the table at a TABLE location. `db_column_types` is used only when creating a database table."""
    if location.startswith(DATABASE_PREFIX):
        return DatabaseTable(
            spark,
            configured_database(spark),
            location.removeprefix(DATABASE_PREFIX),
            schema,
            db_column_types,
        )
    return FolderTable(spark, location, schema)


def read_lookup(
    spark: SparkSession, location: str, schema: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Read the current snapshot of the table at a TABLE location, whether or not it is versioned."""
    if not location.startswith(DATABASE_PREFIX):
        versioned_table = VersionedTable(spark, location, schema, keys)
        if versioned_table.exists():
            return versioned_table.read()
    return open_table(spark, location, schema).read()


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open the topic at a TOPIC location."""
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaTopic(spark, url.netloc, url.path.lstrip("/"))
    return FolderTopic(spark, location)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand stores its handler in `run`."""
    parser = argparse.ArgumentParser(
        "instalake",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable,
        with_quarantine: bool = True,
        **required_options: str,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, metavar in required_options.items():
            subparser.add_argument(f"--{option}", required=True, metavar=metavar)
        if with_quarantine:
            subparser.add_argument(
                "--quarantine",
                required=True,
                metavar="FOLDER",
                help="where rejected rows go",
            )
            subparser.add_argument(
                "--strict", action="store_true", help="fail if any row is rejected"
            )
        return subparser

    subparser = add_command("extract", _extract, pages="PARQUET", output="FOLDER")
    subparser.add_argument(
        "--page-count", type=int, help="listings to cover (default: all)"
    )
    subparser.add_argument(
        "--listing-prefix",
        default=DEFAULT_SHOP.listing_prefix,
        help="a listing's url before its number",
    )
    subparser.add_argument(
        "--item-type",
        default=DEFAULT_SHOP.card.value,
        help="the itemtype of a listing's cards",
    )

    subparser = add_command(
        "catalog", _catalog, with_quarantine=False, products="CSV", output="FOLDER"
    )
    subparser.add_argument(
        "--table", metavar="NAME", help="also replace this database table"
    )

    add_command(
        "reprice", _reprice, with_quarantine=False, products="CSV", catalog="FOLDER"
    )

    add_command("decode", _decode, dumps="FILES", output="FOLDER")

    subparser = add_command("publish", _publish, entries="CSV", topic="TOPIC")
    subparser.add_argument(
        "--multi-line",
        action="store_true",
        help="fields may hold line breaks, as decode writes them",
    )
    subparser.add_argument(
        "--key-bytes", type=int, default=KEY_BYTES, choices=range(1, MAX_KEY_BYTES + 1)
    )
    subparser.add_argument(
        "--load-id",
        help="a name that makes repeating this run harmless (folder topics only)",
    )

    subparser = add_command(
        "ingest", _ingest, topic="TOPIC", blacklist="TABLE", progress="FOLDER"
    )
    subparser.add_argument(
        "--distinct", action="store_true", help="store each entry only once"
    )
    subparser.add_argument(
        "--poll-seconds",
        type=float,
        help="keep running instead of stopping when drained",
    )

    subparser = add_command(
        "decide",
        _decide,
        requests="PARQUET",
        blacklist="TABLE",
        catalog="TABLE",
        answers="FOLDER",
        log="TABLE",
    )
    subparser.add_argument(
        "--term-months", type=int, default=DEFAULT_POLICY.term_months
    )
    subparser.add_argument(
        "--income-share", type=float, default=DEFAULT_POLICY.income_share
    )
    subparser.add_argument(
        "--unordered-ids",
        action="store_true",
        help="save the sort that numbers the log by arrival",
    )
    mode_group = subparser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--load-id", help="a name that makes repeating this run harmless"
    )
    mode_group.add_argument(
        "--progress",
        metavar="FOLDER",
        help="read the requests as a stream and keep its progress here",
    )
    subparser.add_argument(
        "--poll-seconds",
        type=float,
        help="keep the stream running instead of stopping when drained",
    )

    add_command("export", _export, with_quarantine=False, output="FOLDER")

    subparser = add_command("query", _query, with_quarantine=False, data="FOLDER")
    subparser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    subparser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the result as Parquet instead of showing its first rows",
    )
    return parser


def _extract(spark: SparkSession, given: argparse.Namespace) -> None:
    """Extract products from stored pages into a CSV and print its path."""
    shop = replace(
        DEFAULT_SHOP,
        listing_prefix=given.listing_prefix,
        card=DEFAULT_SHOP.card._replace(value=given.item_type),
    )
    pages_df = FolderTable(spark, given.pages, schemas.SHOP_PAGES).read()
    print(
        run_extraction(
            pages_df,
            given.output,
            _create_quarantine(spark, given),
            given.page_count,
            shop,
        ).csv_path
    )


def _catalog(spark: SparkSession, given: argparse.Namespace) -> None:
    """Build the catalog from a products CSV and overwrite the published catalog."""
    table = (
        DatabaseTable(
            spark, configured_database(spark), given.table, schemas.SMARTPHONES
        )
        if given.table
        else None
    )
    run_catalog_build(spark, given.products, given.output, table)


def _reprice(spark: SparkSession, given: argparse.Namespace) -> None:
    """Upsert a products CSV into a versioned catalog, keeping model ids stable."""
    catalog = catalog_at(spark, given.catalog)
    unversioned_table = FolderTable(spark, given.catalog, schemas.SMARTPHONES)
    if unversioned_table.folder.exists() and not catalog.exists():
        catalog.replace(unversioned_table.read())
    run_catalog_upsert(csv_files.read_products(spark, given.products), catalog)


def _decode(spark: SparkSession, given: argparse.Namespace) -> None:
    """Decode binary dumps into a blacklist CSV and print its path."""
    print(
        run_decoding(
            read_dump_records(spark, given.dumps),
            given.output,
            _create_quarantine(spark, given),
        ).csv_path
    )


def _publish(spark: SparkSession, given: argparse.Namespace) -> None:
    """Publish the records of a blacklist CSV to the topic."""
    read_csv = (
        csv_files.read_blacklist if given.multi_line else csv_files.read_blacklist_lines
    )
    entries_df = read_csv(spark, given.entries)
    topic = open_topic(spark, given.topic)
    run_publishing(
        entries_df,
        topic,
        _create_quarantine(spark, given),
        given.key_bytes,
        given.load_id,
    )


def _ingest(spark: SparkSession, given: argparse.Namespace) -> None:
    """Append the topic's new messages to the blacklist."""
    blacklist = open_table(
        spark, given.blacklist, schemas.BLACKLIST, column_types(BLACKLIST_LIMITS)
    )
    start_stream = start_distinct_ingest if given.distinct else start_ingest
    stream_config = Progress(given.progress, given.poll_seconds)
    start_stream(
        open_topic(spark, given.topic).stream(),
        blacklist,
        _create_quarantine(spark, given),
        stream_config,
    ).awaitTermination()


def _decide(spark: SparkSession, given: argparse.Namespace) -> None:
    """Evaluate raw requests in batch or streaming mode, and write the answers and the audit log."""
    lookups = Lookups(
        lambda: read_lookup(spark, given.blacklist, schemas.BLACKLIST),
        lambda: read_lookup(spark, given.catalog, schemas.SMARTPHONES, CATALOG_KEY),
    )
    outputs = DecisionOutputs(
        FolderTable(spark, given.answers, ANSWERS_SCHEMA, file_format="json"),
        open_table(spark, given.log, schemas.DECISION_LOGS, column_types(LOG_LIMITS)),
        _create_quarantine(spark, given),
        FolderTable(
            spark, f"{given.answers.rstrip('/')}.decided", DECIDED_REQUESTS_SCHEMA
        ),
        ids_by_arrival=not given.unordered_ids,
    )
    policy = Policy(given.term_months, given.income_share)
    if given.progress:
        requests_df = stream_parquet(spark, given.requests, schemas.API_REQUESTS)
        stream_config = Progress(given.progress, given.poll_seconds)
        start_request_decisions(
            requests_df, lookups, outputs, stream_config, policy
        ).awaitTermination()
    else:
        requests_df = FolderTable(spark, given.requests, schemas.API_REQUESTS).read()
        run_decisions(
            requests_df,
            lookups.blacklist(),
            lookups.catalog(),
            outputs,
            policy,
            given.load_id,
        )


def _export(spark: SparkSession, given: argparse.Namespace) -> None:
    """Export the database's catalog, blacklist and audit log to verified Parquet folders and print their parent path."""
    print(run_export(spark, configured_database(spark), given.output))


def _query(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run a named query over the tables in a data folder."""
    result_df = discover_queries()[given.name](spark, given.data)
    if given.output:
        result_df.write.parquet(given.output)
    else:
        result_df.show(truncate=60)


def _create_quarantine(spark: SparkSession, given: argparse.Namespace) -> Quarantine:
    return Quarantine(spark, given.quarantine, given.strict)
