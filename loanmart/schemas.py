"""Schemas of the input tables and of every layer."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when a DataFrame or stored files do not match the required schema."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def require_columns(
    actual: StructType, required: StructType, dataset_name: str
) -> None:
    """Raise `SchemaError` if a required column is missing or mistyped. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual}
    mismatches = [
        f.simpleString() for f in required if actual_types.get(f.name) != f.dataType
    ]
    if mismatches:
        raise SchemaError(f"{dataset_name} lacks the columns {', '.join(mismatches)}")


# Columns required in every ledger export, with their types in silver.
DECLARED_TYPES = {
    "loan_id": StringType(),
    "customer_id": StringType(),
    "loan_start_date": DateType(),
    "tenure": IntegerType(),
    "installment_num": IntegerType(),
    "loan_amt": FloatType(),
    "due_amt": FloatType(),
    "paid_amt": FloatType(),
    "overdue_amt": FloatType(),
    "balance": FloatType(),
    "snapshot_date": DateType(),
}
DECLARED_COLUMNS = tuple(DECLARED_TYPES)

# Columns derived in silver.
DERIVED_TYPES = {
    "mob": IntegerType(),
    "installments_missed": IntegerType(),
    "first_missed_date": DateType(),
    "dpd": IntegerType(),
}

LOAN_MONTH_KEY = ["loan_id", "snapshot_date"]

_DECLARED_STRING_TYPES = dict.fromkeys(DECLARED_COLUMNS, StringType())

LEDGER_SCHEMA = build_schema(
    **_DECLARED_STRING_TYPES, remark=StringType(), received_at=TimestampNTZType()
)
CORRECTION_SCHEMA = build_schema(
    change_id=LongType(),
    changed_at=TimestampNTZType(),
    change_kind=StringType(),
    **_DECLARED_STRING_TYPES,
)
DELIVERY_SCHEMA = build_schema(
    file_id=LongType(),
    file_name=StringType(),
    received_at=TimestampNTZType(),
    csv_text=StringType(),
)
DEFINITION_SCHEMA = build_schema(
    definition_id=LongType(), min_dpd=IntegerType(), at_mob=IntegerType()
)
REQUEST_SCHEMA = build_schema(
    request_id=LongType(), start_date=StringType(), end_date=StringType()
)

# Bronze and silver also pass through any undeclared source columns.
BRONZE_SCHEMA = build_schema(**_DECLARED_STRING_TYPES | {"snapshot_date": DateType()})
SILVER_SCHEMA = build_schema(**DECLARED_TYPES, **DERIVED_TYPES)
GOLD_SCHEMA = build_schema(
    loan_id=StringType(),
    customer_id=StringType(),
    label=IntegerType(),
    label_def=StringType(),
    snapshot_date=DateType(),
)
CORRECTED_SCHEMA = build_schema(**DECLARED_TYPES, **DERIVED_TYPES, change_id=LongType())
FEATURE_SCHEMA = build_schema(
    customer_id=StringType(),
    snapshot_date=DateType(),
    loans_6m=LongType(),
    bad_loans_6m=LongType(),
    max_dpd_6m=IntegerType(),
    paid_ratio_6m=DoubleType(),
    last_seen=DateType(),
    last_balance=DoubleType(),
)
SKETCH_SCHEMA = build_schema(
    snapshot_date=DateType(), customers=BinaryType(), bad_customers=BinaryType()
)
