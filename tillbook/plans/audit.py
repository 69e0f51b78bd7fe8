"""Reporting on a completed load using only its stored audit findings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.functions import money
from tillbook.operators.frames import alias_columns, union_all
from tillbook.plans.warehouse import open_warehouse
from tillbook.sources import files


def stored_findings(spark: SparkSession, path: str) -> DataFrame:
    """Return the current load's quality checks, malformed date counts, row counts and profile as one DataFrame.

    `path` is the output of a full refresh, or the warehouse itself. This is read-only and runs no load. Each
    row has `section`, `subject` and `finding`, and either a `figure` or a `date_value`.
    """
    nested_path = f"{path}/warehouse"
    read_audit = open_warehouse(
        spark, nested_path if files.exists(spark, nested_path) else path
    ).audit
    profile = read_audit("profile")
    stack_args = [
        (
            f"'{name}', null, {name}"
            if dtype == "date"
            else f"'{name}', cast({name} as decimal(18,2)), null"
        )
        for name, dtype in profile.dtypes
    ]
    sections = {
        "checks": _to_findings(
            read_audit("quality"), "table_name", "check_name", "check_count"
        ),
        "dates": _to_findings(
            read_audit("dates"), "column_name", "'malformed_count'", "malformed_count"
        ),
        "tables": _to_findings(
            read_audit("tables"), "table_name", "'record_count'", "record_count"
        ),
        "profile": profile.selectExpr(
            "'Transactions' as subject",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) as (finding, figure, date_value)",
        ),
    }
    return union_all(
        df.select(lit(name).alias("section"), "*") for name, df in sections.items()
    )


def _to_findings(df: DataFrame, subject: str, finding: str, figure: str) -> DataFrame:
    return df.select(
        *alias_columns(
            subject=subject, finding=finding, figure=money.round_to_cents(figure)
        )
    )
