"""Run one corpus query and write its result: `python -m tillbook.llm QUERY TABLES OUTPUT`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillbook.llm import queries
from tillbook.session import session_builder
from tillbook.sources.parquet import write_table


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: function
        for name, function in functions
        if function.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="python -m tillbook.llm", description=queries.__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "tables", help="folder with documents.parquet, pages.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.getActiveSession() or session_builder("tillbook-llm").getOrCreate()
    )
    write_table(queries_by_name[args.query](spark, args.tables), args.output)


if __name__ == "__main__":
    main()
