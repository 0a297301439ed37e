"""The command line: run the layer jobs, SQL or a ready-made query. The exit status is 1 if anything failed."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.plans.backfill import MONTH, replay_by_month
from tierforge.plans.bronze import mirror_tables, sync_tables
from tierforge.plans.control import to_bronze_name
from tierforge.plans.outcomes import FAILURE_STATUSES, report
from tierforge.plans.refresh import refresh_layers
from tierforge.plans.silver import SilverBuild
from tierforge.plans.sql import SqlRunner
from tierforge.queries import all_queries
from tierforge.session import build_session
from tierforge.sources.layer import Layer
from tierforge.sources.table import Keys
from tierforge.streaming.layers import sync_new_files

PREVIEW_ROWS = 20

_PATH_HELP = {
    "raw": "folder of the raw layer",
    "bronze": "folder of the bronze layer",
    "silver": "folder of the silver layer",
    "control": "the control table, as Parquet or as a .csv file with a header",
    "mapping": "the column mapping, as Parquet or as a .csv file with a header",
    "data": "folder of the input tables",
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    return options.run(build_session(options.master), options)


def _run_mirror(spark: SparkSession, options: argparse.Namespace) -> int:
    """Create missing bronze tables and run their initial load."""
    raw = Layer(spark, options.raw)
    bronze = Layer(spark, options.bronze)
    return _show_outcomes(
        mirror_tables(raw, bronze, _read_metadata(spark, options.control))
    )


def _run_sync(spark: SparkSession, options: argparse.Namespace) -> int:
    """Merge the latest raw records into bronze."""
    raw = Layer(spark, options.raw)
    bronze = Layer(spark, options.bronze)
    sync = (
        sync_new_files
        if options.incremental
        else partial(sync_tables, run_id=options.run_id)
    )
    return _show_outcomes(
        report(spark, sync(raw, bronze, _read_metadata(spark, options.control)))
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> int:
    """Backfill one raw table into bronze month by month, resuming any interrupted backfill."""
    bronze = Layer(spark, options.bronze).create()
    table_name = to_bronze_name(options.table)
    raw_df = Layer(spark, options.raw).read(options.table)
    history = bronze.table(f"_{table_name}_backfill")
    months = replay_by_month(
        raw_df, bronze.adopt(table_name), history, Keys(tuple(options.key))
    )
    months.orderBy(MONTH).show(months.count())
    return 0


def _run_silver(spark: SparkSession, options: argparse.Namespace) -> int:
    """Create, split or load the silver tables for the selected bronze sources."""
    bronze = Layer(spark, options.bronze)
    silver = Layer(spark, options.silver)
    mapping = _read_metadata(spark, options.mapping)
    sources = options.source or bronze.names()
    build = SilverBuild(
        mapping, sources, bronze, silver, options.schema, options.transform
    )
    jobs = {"create": build.create_tables, "split": build.split, "load": build.load}
    return _show_outcomes(report(spark, jobs[options.step]()))


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the pipeline from raw through bronze to silver."""
    layers = (
        Layer(spark, path) for path in (options.raw, options.bronze, options.silver)
    )
    control = _read_metadata(spark, options.control)
    mapping = _read_metadata(spark, options.mapping)
    run = refresh_layers(*layers, control, mapping, options.run_id, options.transform)
    return _show_outcomes(run.as_frame(spark))


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a read-only query over the tables in the given layers."""
    runner = SqlRunner(spark, options.timeout)
    for path in options.layer:
        runner.expose(Layer(spark, path))
    result = runner.run(options.text, dict(options.bind))
    if result.rows is None:
        print(f"{result.outcome}: {result.message}", file=sys.stderr)
        return 1
    return _output_result(result.rows, options.output)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a ready-made query."""
    return _output_result(
        all_queries()[options.name](spark, options.data), options.output
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tierforge", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_PATH_HELP[option]
            )
        return subparser

    add_command("mirror", _run_mirror, "raw", "bronze", "control")
    sync = add_command("sync", _run_sync, "raw", "bronze", "control")
    sync.add_argument(
        "--incremental",
        action="store_true",
        help="read only the raw files that are new",
    )
    refresh = add_command(
        "refresh", _run_refresh, "raw", "bronze", "silver", "control", "mapping"
    )
    for command_parser in (sync, refresh):
        command_parser.add_argument(
            "--run-id", help="repeat the id of a stopped run to continue it"
        )

    backfill = add_command("backfill", _backfill, "raw", "bronze")
    backfill.add_argument("table", help="the raw table")
    backfill.add_argument(
        "--key",
        action="append",
        required=True,
        help="a key column, spelled as in the table",
    )

    silver = add_command("silver", _run_silver, "bronze", "silver", "mapping")
    silver.add_argument("step", choices=["create", "split", "load"])
    silver.add_argument(
        "--source", action="append", help="a bronze table; by default all of them"
    )
    silver.add_argument(
        "--schema", help="use the mapping rows that name their source as SCHEMA.table"
    )
    for command_parser in (silver, refresh):
        command_parser.add_argument(
            "--transform",
            action="store_true",
            help="apply the mapping's transformations",
        )

    sql = add_command("sql", _run_sql)
    sql.add_argument("text")
    sql.add_argument(
        "--layer",
        action="append",
        required=True,
        help="folder of a layer whose tables may be read",
    )
    sql.add_argument(
        "--bind",
        action="append",
        nargs=2,
        default=[],
        metavar=("NAME", "VALUE"),
        help="value of :NAME",
    )
    sql.add_argument(
        "--timeout", type=float, help="cancel the query after so many seconds"
    )
    query = add_command("query", _run_query, "data")
    query.add_argument("name", choices=all_queries(), metavar="name")
    for command_parser in (sql, query):
        command_parser.add_argument(
            "--output",
            help="a new folder for the whole result; by default a preview is printed",
        )
    return parser


def _read_metadata(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.csv(path, header=True, escape='"')
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )


def _show_outcomes(outcomes: DataFrame) -> int:
    outcomes.show(outcomes.count(), truncate=False)
    return (
        0 if outcomes.filter(F.col("status").isin(*FAILURE_STATUSES)).isEmpty() else 1
    )


def _output_result(df: DataFrame, output_path: str | None) -> int:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(PREVIEW_ROWS)
    return 0
