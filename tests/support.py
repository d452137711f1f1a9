"""Helpers for building small tables and comparing results. All loan and customer data is synthetic."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanlens.operators import lookup, sequences
from loanlens.schemas import DQ_RESULTS, RAW_LOANS, TABLES

NAN = math.nan
FEED_START = datetime(2025, 7, 1)
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

CLEAN_LOAN = {
    "customer_id": "CUST1000",
    "loan_amount": 1000.0,
    "loan_type": "TERM_LOAN",
    "risk_rating": "BBB",
    "pd_score": 0.01,
    "lgd_score": 0.5,
    "exposure_at_default": 1000.0,
    "region": "EMEA",
    "origination_date": "2024-01-15",
    "maturity_date": "2029-01-15",
    "status": "ACTIVE",
    "sector": "ENERGY",
    "currency": "USD",
    "loaded_at": "2025-06-30 18:00:00",
}


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def tiny_thresholds() -> Iterator[None]:
    """Lower the row thresholds so that small inputs trigger hot-key salting and block splitting of sequences."""
    with patch.object(sequences, "MIN_BLOCK_ROWS", 2), patch.object(
        lookup, "HOT_KEY_ROWS", 1
    ):
        yield


def arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def loan_rows(*row_overrides: Mapping) -> list[dict]:
    """Build one loan row per mapping, applying its overrides to a clean loan with a unique ID."""
    return [
        {"row_id": row_id, "loan_id": f"{row_id:08X}-000", **CLEAN_LOAN, **overrides}
        for row_id, overrides in enumerate(row_overrides, 1)
    ]


def loans(spark: SparkSession, *row_overrides: Mapping) -> DataFrame:
    return create_dataframe(spark, loan_rows(*row_overrides), RAW_LOANS)


def make_change(change_id: int, hours: float, **overrides) -> dict:
    """Build a change event, by default an update to loan 'L1' that occurs and arrives ``hours`` after FEED_START."""
    event_time = FEED_START + timedelta(hours=hours)
    metadata = {
        "change_type": "UPDATE",
        "source_system": "ledger",
        "changed_at": event_time,
        "arrived_at": event_time,
    }
    return {
        "change_id": change_id,
        "loan_id": "L1",
        **metadata,
        **CLEAN_LOAN,
        **overrides,
    }


def results(spark: SparkSession, *row_overrides: Mapping) -> DataFrame:
    """Build passing results for one check across daily runs (R01, R02, ...), with per-row overrides."""
    defaults = {
        "check_name": "NULL_COMPLETENESS",
        "table_name": "raw_loans",
        "column_name": "loan_id",
        "status": "PASS",
        "records_checked": 1000,
        "records_failed": 0,
        "failure_rate": 0.0,
        "details": "",
    }
    rows = (
        {
            "run_id": f"R{day + 1:02}",
            "checked_at": datetime(2025, 1, 1) + timedelta(day),
            **defaults,
            **overrides,
        }
        for day, overrides in enumerate(row_overrides)
    )
    return create_dataframe(spark, rows, DQ_RESULTS)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(collect_rows(df, *columns), key=_sort_key)


def to_pandas_by_row_id(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("row_id").sort_index()


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(statement: str, input_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = f"{input_dir}/{name}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point summation error."""
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    ), f"{actual.schema}\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual_rows, expected_rows = (
        sorted(zip(*table.to_pydict().values(), strict=True), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert actual_row == expected_row or all(
            map(_same_value, actual_row, expected_row)
        ), (actual_row, expected_row)


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (0,) if value is None else (1,) if value != value else (2, value)
        for value in row
    ]


def _same_value(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-14)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return found == wanted
