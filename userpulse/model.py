"""Entities, table names and the typing rules shared by all jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The four collections the ELT pulls; each lands in raw_<entity>.
ENTITIES = ("users", "carts", "posts", "todos")
RAW_TABLES = {entity: f"raw_{entity}" for entity in ENTITIES}

# Columns of the per-user summaries, in output order.
SUMMARY_KEY = ["user_id", "firstName", "lastName"]
SUMMARY_MEASURES = ["total_products", "total_quantity", "total_amount", "post_count",
                    "total_reactions", "total_todos", "completed_todos", "pending_todos"]
SUMMARY_COLUMNS = SUMMARY_KEY + SUMMARY_MEASURES
MONEY = T.DecimalType(38, 2)

# Columns every landed record is projected to when it is reported after a load.
LANDED_RECORD_FIELDS = [
    ("id", "bigint"), ("userId", "bigint"), ("firstName", "string"), ("lastName", "string"),
    ("totalProducts", "bigint"), ("totalQuantity", "bigint"), ("total", "decimal(18,2)"),
    ("reactions", "bigint"), ("completed", "boolean"),
]


def column_kind(data_type: T.DataType) -> str:
    """Coarse kind of a table column, used to decide which JSON values it can hold."""
    if isinstance(data_type, T.StringType | T.DateType | T.TimestampType | T.TimestampNTZType):
        return "string"
    if isinstance(data_type, T.LongType):
        return "bigint"
    if isinstance(data_type, T.IntegerType | T.ShortType | T.ByteType):
        return "int"
    if isinstance(data_type, T.DecimalType | T.DoubleType | T.FloatType):
        return "fractional"
    if isinstance(data_type, T.BooleanType):
        return "boolean"
    if isinstance(data_type, T.ArrayType):
        return "array"
    if isinstance(data_type, T.StructType | T.MapType):
        return "struct"
    return "any"


def column_kinds(schema: T.StructType) -> dict[str, str]:
    """Column name -> kind for every top-level column of a raw table schema."""
    return {field.name: column_kind(field.dataType) for field in schema.fields}
