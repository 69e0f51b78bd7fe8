"""Helpers shared by the tests."""

import io
import itertools
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook import crosscheck, schemas
from tillbook.operators.frames import small_frame

# Force even small inputs to shuffle across multiple partitions, as large tables do.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}


def sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return small_frame(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def tuples(rows: DataFrame) -> list[tuple]:
    return [tuple(row) for row in rows.collect()]


def delivery(ingest_seq: int, **overrides) -> dict:
    """Build a default raw transaction with the given field overrides. Amounts may be passed as strings."""
    row = {
        "ingest_seq": ingest_seq,
        "transaction_id": f"t{ingest_seq}",
        "transaction_date": "2024-03-01",
        "transaction_time": "12:00:00",
        "customer_id": "c1",
        "product_id": "p1",
        "store_id": "s1",
        "quantity": 1,
        "unit_price": "10.00",
        "gross_amount": "10.00",
        "discount_percentage": 0,
        "discount_amount": "0.00",
        "net_amount": "10.00",
        "tax_amount": "0.80",
        "total_amount": "10.80",
        "payment_method": "Cash",
        "received_at": datetime(2024, 3, 1, 13),
    }
    assert overrides.keys() <= row.keys()
    return convert_money_fields({**row, **overrides})


def convert_money_fields(row: dict) -> dict:
    return {
        name: (
            Decimal(value)
            if value is not None and name.endswith(("_price", "_amount"))
            else value
        )
        for name, value in row.items()
    }


def write_parquet(path: Path, rows: list[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [convert_money_fields(row) for row in rows], to_arrow_schema(schema)
        ),
        path,
    )


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in schemas.INPUT_TABLES.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        for name in schemas.INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(query))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a small tolerance."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, actual_col, expected_col in zip(
        actual.schema.names, actual.columns, expected.columns
    ):
        for i, (value, expected_value) in enumerate(
            zip(actual_col.to_pylist(), expected_col.to_pylist())
        ):
            if value != (
                pytest.approx(expected_value, rel=1e-9, abs=1e-12)
                if isinstance(expected_value, float)
                else expected_value
            ):
                pytest.fail(
                    f"{name} in row {i} is {value!r:.200}, not {expected_value!r:.200}"
                )


def get_physical_plan(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        rows.explain(mode=mode)
    return output.getvalue()


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each Spark stage run inside the `with` block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages.extend(
        map(
            jvm_sc.statusStore().lastStageAttempt,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
    )


def get_expected_result(data_dir: str, query_name: str) -> pa.Table:
    return run_duckdb_query(data_dir, crosscheck.load_statements()[query_name])


class Stop(Exception):
    """Simulates an application crash."""


@contextmanager
def stopping_at(module, function: str, call: int = 1) -> Iterator[None]:
    """Patch `function` so that invocation number `call` raises `Stop` before any side effects occur."""
    original = getattr(module, function)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise Stop(function)
        return original(*args, **kwargs)

    with mock.patch.object(module, function, fail_on_nth_call):
        yield
