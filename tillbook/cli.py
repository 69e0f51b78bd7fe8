"""Command-line interface: run `python -m tillbook <command>`, or pass the same arguments via `spark-submit`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillbook import catalog
from tillbook.analytics.rfm import REPORT_DATE
from tillbook.plans import erasure, exports, report
from tillbook.plans.audit import stored_findings
from tillbook.plans.deliveries import merge_delivery
from tillbook.plans.load import load_warehouse
from tillbook.plans.refresh import StageFailedError, full_refresh
from tillbook.plans.warehouse import (
    LOOKUP_COLUMNS,
    IncompleteWarehouseError,
    open_warehouse,
)
from tillbook.quality.dates import MalformedDateError
from tillbook.session import session_builder
from tillbook.sources.csv import write_csv
from tillbook.sources.extracts import Extracts
from tillbook.sources.parquet import read_input, write_table
from tillbook.streaming.feed import start_feed
from tillbook.streaming.tables import all_live_tables

MAX_DISPLAY_ROWS = 100

# Exceptions reported as a plain error message; all others propagate with a traceback.
_EXPECTED_FAILURES = (
    StageFailedError,
    MalformedDateError,
    IncompleteWarehouseError,
    catalog.OptionError,
    AnalysisException,
    FileExistsError,
    FileNotFoundError,
)

_ARGUMENTS = {
    "extracts": {
        "help": "folder with transactions.csv, customers.csv, products.csv and stores.csv"
    },
    "warehouse": {"help": "the warehouse folder"},
    "output": {"help": "folder to write to"},
    "loaded": {"help": "the output folder of a refresh, or a warehouse folder"},
    "exports": {"help": "the folder of the warehouse's CSV exports"},
    "column": {"choices": LOOKUP_COLUMNS, "help": "what to look the sales up by"},
    "value": {"help": "the exact id, or a day as yyyy-MM-dd"},
    "statement": {
        "help": "SQL over customers, products, stores, transactions and fact_sales"
    },
    "query": {
        "choices": catalog.get_queries(),
        "metavar": "query",
        "help": "a name from the list command",
    },
    "job": {
        "choices": catalog.get_jobs(),
        "metavar": "job",
        "help": "a name that the list command marks as a job",
    },
    "tables": {
        "help": "folder with raw_transactions.parquet and the other delivered tables"
    },
    "landing": {"help": "folder in which Parquet files of transactions arrive"},
    "masters": {
        "help": "folder with raw_customers.parquet, raw_products.parquet and raw_stores.parquet"
    },
    "--strict": {
        "action": "store_true",
        "help": "stop at a malformed date, before the warehouse is touched",
    },
    "--parquet": {
        "action": "store_true",
        "help": "the extracts are raw_<name>.parquet tables instead",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "default": REPORT_DATE,
        "help": "the report date (default: %(default)s)",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "OPTION=VALUE",
        "help": "an option from the list command",
    },
    "--output": {
        "help": "store the result in this folder instead of printing its first rows"
    },
    "--csv": {"action": "store_true", "help": "store as CSV instead of Parquet"},
    "--interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "--files-per-batch": {"type": int, "help": "the most files in one micro-batch"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list()
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        args.run(
            SparkSession.getActiveSession() or session_builder().getOrCreate(), args
        )
    except _EXPECTED_FAILURES as error:
        print(f"tillbook {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="A store chain's sales warehouse on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable[[SparkSession, argparse.Namespace], None],
        *arguments: str,
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    subparsers.add_parser("list", help=_list.__doc__)
    add_command("refresh", _refresh, "extracts", "output", "--strict", "--as-of")
    add_command("load", _load, "extracts", "warehouse", "--strict", "--parquet")
    add_command("audit", _audit, "loaded")
    add_command("merge", _merge, "tables", "warehouse")
    add_command("erase", _erase, "tables", "warehouse", "exports")
    add_command("lookup", _lookup, "warehouse", "column", "value", "--output", "--csv")
    add_command("report", _report, "warehouse", "output", "--as-of")
    add_command("charts", _charts, "warehouse", "output", "--as-of")
    add_command("export", _export, "warehouse", "output")
    add_command("sql", _sql, "warehouse", "statement", "--output", "--csv")
    add_command("query", _query, "query", "tables", "--set", "--output", "--csv")
    add_command("job", _job, "job", "tables", "output", "--set")
    add_command(
        "feed", _feed, "landing", "masters", "output", "--interval", "--files-per-batch"
    )
    return parser


def _list() -> None:
    """List the catalog's queries and jobs with their options."""
    jobs = catalog.get_jobs()
    for name, query in catalog.get_queries().items():
        summary = inspect.getdoc(query).splitlines()[0]
        options = "".join(f" [{option}]" for option in catalog.options(query))
        print(f"{name:32}{'job' if name in jobs else 'query':7}{summary}{options}")


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run load, report, charts and export on a folder of CSV extracts."""
    _show(full_refresh(spark, args.extracts, args.output, args.strict, args.as_of))
    _show(stored_findings(spark, args.output), "findings")


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the extracts and overwrite the warehouse."""
    extracts = (Extracts.from_parquet if args.parquet else Extracts.from_csv)(
        spark, args.extracts
    )
    warehouse = load_warehouse(extracts, args.warehouse, args.strict)
    for audit_name in ("quality", "dates", "profile"):
        _show(warehouse.audit(audit_name), audit_name)
    _show(warehouse.control_totals(), "tables")


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the audit findings of the latest completed load without reloading."""
    _show(stored_findings(spark, args.loaded))


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the sales, customers and products in csv_records.parquet into a warehouse."""
    records = read_input(spark, args.tables, "csv_records")
    _show(
        merge_delivery(open_warehouse(spark, args.warehouse), records).control_totals()
    )


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase accounts marked as closed in customer_updates.parquet from a warehouse and its exports."""
    closed_accounts = erasure.closed_accounts(
        read_input(spark, args.tables, "customer_updates")
    )
    _show(
        erasure.erase_customers(
            open_warehouse(spark, args.warehouse), args.exports, closed_accounts
        )
    )


def _lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Look up sales in a warehouse by store, customer, product or date."""
    _write_or_show(
        open_warehouse(spark, args.warehouse).sales_of(args.column, args.value), args
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish and print the executive report of a warehouse."""
    _publish(
        report.report_sections(open_warehouse(spark, args.warehouse), args.as_of),
        args.output,
    )


def _charts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish and print the chart datasets of a warehouse."""
    _publish(
        report.charts(open_warehouse(spark, args.warehouse), args.as_of), args.output
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a warehouse as CSV files for a BI tool."""
    exported = exports.export_bundle(open_warehouse(spark, args.warehouse), args.output)
    _show(exports.manifest(exported, args.output))


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement against the warehouse tables."""
    _write_or_show(open_warehouse(spark, args.warehouse).sql(args.statement), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a catalog query on a folder of input Parquet tables."""
    query = catalog.get_queries()[args.query]
    _write_or_show(
        query(spark, args.tables, **catalog.parse_options(query, args.set)), args
    )


def _job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a catalog job and write its tables. A rerun with the same output folder resumes or overwrites."""
    job = catalog.get_jobs()[args.job]
    _show(
        job(
            spark,
            args.tables,
            output=args.output,
            **catalog.parse_options(job, args.set),
        )
    )


def _feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream transaction files from a landing folder into the live tables."""
    tables = all_live_tables(
        spark, args.output, Extracts.from_parquet(spark, args.masters)
    )
    checkpoint = f"{args.output}/checkpoint"
    start_feed(
        spark, args.landing, checkpoint, tables, args.interval, args.files_per_batch
    ).awaitTermination()


def _publish(datasets: dict[str, report.Dataset], output_dir: str) -> None:
    for name, dataset in report.publish(datasets, output_dir).items():
        _show(dataset.rows, name)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        (write_csv if args.csv else write_table)(df, args.output)
    else:
        _show(df)


def _show(df: DataFrame, title: str = "") -> None:
    if title:
        print(title.replace("_", " ").upper())
    df.show(MAX_DISPLAY_ROWS, truncate=60)
