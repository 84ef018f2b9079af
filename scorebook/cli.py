"""Command-line interface to refresh a warehouse, query it with SQL, or run a single job.

Session settings come from ``spark-submit`` or the Spark configuration; this module does not set cluster resources.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scorebook.catalog import entry_points
from scorebook.plans.publish import TableSet
from scorebook.plans.refresh import Refresh
from scorebook.sinks.csv import CsvSink
from scorebook.sinks.jdbc import JdbcSink
from scorebook.sinks.warehouse import DATABASE_SETTING, Warehouse
from scorebook.sources.folders import (
    read_archive_folder,
    read_deliveries,
    read_line_tree,
)
from scorebook.storage import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print or save its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in sorted(entry_points().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    builder = SparkSession.builder.appName("scorebook").config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    )
    spark = builder.getOrCreate()
    with scratch_scope(spark):
        result = options.action(spark, options)
        if options.save:
            result.write.parquet(options.save)
        else:
            result.show(
                options.rows, truncate=options.action is not _superseded_command and 60
            )


def _refresh_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    refresh = Refresh(
        Warehouse(spark, options.warehouse, options.database),
        TableSet.standard().only(*options.tables),
        resume=options.resume,
        strict=options.strict,
        keep_log=options.keep_log,
        sink=options.sink,
    )
    if options.archives:
        return refresh.from_archives(
            read_archive_folder(spark, options.archives)
        ).report()
    if options.files:
        return refresh.from_files(read_deliveries(spark, options.files)).report()
    return refresh.from_lines(read_line_tree(spark, options.large_files)).report()


def _sql_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    Warehouse(spark, options.warehouse).attach()
    return spark.sql(options.statement)


def _superseded_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    folders = Warehouse(spark, options.warehouse).superseded()
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")


def _run_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = entry_points()[options.job]
    if options.database:
        spark.conf.set(DATABASE_SETTING, options.database)
    if options.warehouse is None:
        return job(spark, options.data_dir)
    if "output_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} stores no tables; use --save to keep its result"
        )
    return job(spark, options.data_dir, output_dir=options.warehouse)


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )
    output_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder instead",
    )

    parser = argparse.ArgumentParser(
        prog="scorebook", description="Turn play-by-play logs into typed tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs that 'run' accepts")

    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[output_parser],
        help="rebuild a warehouse's tables from raw logs",
    )
    refresh_parser.add_argument("warehouse", help="the output folder")
    source_group = refresh_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--archives", metavar="PATH", help="a ZIP file, or a folder of them"
    )
    source_group.add_argument(
        "--files", metavar="FOLDER", help="the root of extracted log folders"
    )
    source_group.add_argument(
        "--large-files",
        metavar="FOLDER",
        help="the same, for files too large to read whole",
    )
    table_names = list(TableSet.standard())
    refresh_parser.add_argument(
        "--tables",
        nargs="+",
        choices=table_names,
        default=table_names,
        metavar="NAME",
        help="only these",
    )
    refresh_parser.add_argument(
        "--database", help="keep the views in this catalog database"
    )
    refresh_parser.add_argument(
        "--resume", action="store_true", help="continue an unfinished refresh"
    )
    refresh_parser.add_argument(
        "--strict", action="store_true", help="stop at a record that belongs to no game"
    )
    refresh_parser.add_argument(
        "--keep-log",
        action="store_true",
        help="keep the staged log, so that 'run' can analyse it",
    )
    sink_group = refresh_parser.add_mutually_exclusive_group()
    sink_group.add_argument(
        "--jdbc",
        dest="sink",
        type=JdbcSink,
        metavar="URL",
        help="deliver the tables to a database",
    )
    sink_group.add_argument(
        "--csv",
        dest="sink",
        type=CsvSink,
        metavar="FOLDER",
        help="deliver the tables as CSV",
    )
    refresh_parser.set_defaults(action=_refresh_command)

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="query a warehouse's tables by name"
    )
    sql_parser.add_argument("warehouse")
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(action=_sql_command)

    superseded_parser = subparsers.add_parser(
        "superseded",
        parents=[output_parser],
        help="list the folders that no table reads",
    )
    superseded_parser.add_argument("warehouse")
    superseded_parser.set_defaults(action=_superseded_command)

    run_parser = subparsers.add_parser(
        "run",
        parents=[output_parser],
        help="run one job over input tables or a kept staged log",
    )
    run_parser.add_argument("job", choices=sorted(entry_points()), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--warehouse", metavar="FOLDER", help="where the job stores its tables"
    )
    run_parser.add_argument(
        "--database", help="keep the views in this catalog database"
    )
    run_parser.set_defaults(action=_run_command)
    return parser
