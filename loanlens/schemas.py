"""Explicit schemas for the tables that the library reads and writes.

All columns are nullable and loan dates are strings, so that invalid records can be loaded and then checked.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DOUBLE = DoubleType()
LONG = LongType()
DATE = DateType()
TIME = TimestampNTZType()


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Business attributes of a loan, excluding its key and load metadata.
ATTRIBUTE_TYPES = {
    "customer_id": STRING,
    "loan_amount": DOUBLE,
    "loan_type": STRING,
    "risk_rating": STRING,
    "pd_score": DOUBLE,
    "lgd_score": DOUBLE,
    "exposure_at_default": DOUBLE,
    "region": STRING,
    "origination_date": STRING,
    "maturity_date": STRING,
    "status": STRING,
    "sector": STRING,
    "currency": STRING,
}
LOAN_COLUMN_TYPES = {"loan_id": STRING, **ATTRIBUTE_TYPES, "loaded_at": STRING}

LOAN_ATTRIBUTES = tuple(ATTRIBUTE_TYPES)
LOAN_COLUMNS = tuple(LOAN_COLUMN_TYPES)
NUMERIC_LOAN_COLUMNS = tuple(
    name for name, data_type in ATTRIBUTE_TYPES.items() if data_type == DOUBLE
)

RAW_LOANS = build_schema(row_id=LONG, **LOAN_COLUMN_TYPES)
LOAN_SNAPSHOTS = build_schema(row_id=LONG, as_of_date=DATE, **LOAN_COLUMN_TYPES)
LOAN_CHANGES = build_schema(
    change_id=LONG,
    change_type=STRING,
    source_system=STRING,
    changed_at=TIME,
    arrived_at=TIME,
    loan_id=STRING,
    **ATTRIBUTE_TYPES,
)
LOAN_EXTRACTS = build_schema(file_name=STRING, line_no=LONG, line_text=STRING)
DQ_RESULTS = build_schema(
    run_id=STRING,
    check_name=STRING,
    table_name=STRING,
    column_name=STRING,
    status=STRING,
    records_checked=LONG,
    records_failed=LONG,
    failure_rate=DOUBLE,
    details=STRING,
    checked_at=TIME,
)
DQ_RULES = build_schema(
    rule_id=LONG,
    check_name=STRING,
    rule_kind=STRING,
    column_name=STRING,
    min_value=DOUBLE,
    max_value=DOUBLE,
    allowed_values=ArrayType(STRING),
    scope_column=STRING,
    scope_value=STRING,
    warn_rate=DOUBLE,
    fail_rate=DOUBLE,
)
BORROWERS = build_schema(
    customer_id=STRING,
    legal_name=STRING,
    registration_no=STRING,
    parent_customer_id=STRING,
    sector=STRING,
    region=STRING,
)
FX_RATES = build_schema(
    currency=STRING, rate_date=DATE, usd_per_unit=DOUBLE, published_at=TIME
)

TABLES = {
    "raw_loans": RAW_LOANS,
    "loan_snapshots": LOAN_SNAPSHOTS,
    "loan_changes": LOAN_CHANGES,
    "loan_extracts": LOAN_EXTRACTS,
    "dq_results": DQ_RESULTS,
    "dq_rules": DQ_RULES,
    "borrowers": BORROWERS,
    "fx_rates": FX_RATES,
}
