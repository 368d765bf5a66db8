"""JSON typing rules as Spark column expressions over VARIANT values.

Bodies and lines are parsed once with `try_parse_json` into Spark's VARIANT type,
which keeps numbers exactly (integers as longs, other numbers as decimals) and
records which JSON type each value has. Everything below is built from Spark
built-ins and higher-order functions, so validation runs in the JVM under
whole-stage code generation, with no Python on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OBJECT = "map<string,variant>"
ARRAY = "array<variant>"
_END = "end of text"

# JSON types as `schema_of_variant` writes them. A name in backticks is left to the closer checks.
_ANY_TYPES = "[^<>`]*+"
for _ in range(4):
    _ANY_TYPES = f"(?:[^<>`]++|<{_ANY_TYPES}>)*+"
_NUMBER = r"BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)"
_FITTING = {"string": "STRING", "bigint": "BIGINT", "int": "BIGINT", "fractional": _NUMBER, "boolean": "BOOLEAN",
            "array": f"ARRAY<{_ANY_TYPES}>", "struct": f"OBJECT<{_ANY_TYPES}>"}


def parse_whole(text: Column) -> Column:
    """The VARIANT value of a text that is one JSON value and nothing else, else null."""
    return _parse_only(text, "variant")


def _parse_only(text: Column, as_type: str) -> Column:
    """A text that is one JSON value and nothing else, as `as_type`; else null.

    The parser stops after the first value and ignores what follows. So the text is
    parsed as the first of two elements of an array: anything after the value breaks the
    array or changes its length.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    return F.transform(F.array(pair), lambda v: F.when(
        (F.try_variant_get(v, "$[1]", "string") == _END) & F.try_variant_get(v, "$[2]", "variant").isNull(),
        F.try_variant_get(v, "$[0]", as_type)))[0]


def parse_object(text: Column) -> Column:
    """The top-level keys of a JSON object text as map<string, variant>; null when the
    text is null, not valid JSON, not an object, or has more after the object."""
    return _parse_only(text, OBJECT)


def as_object(value: Column) -> Column:
    """A VARIANT object as map<string, variant>; null for any other value."""
    return F.try_variant_get(value, "$", OBJECT)


def as_array(value: Column) -> Column:
    """A VARIANT array as array<variant>; null for any other value (null included)."""
    return F.try_variant_get(value, "$", ARRAY)


def kind_from_schema(schema: Column, value: Column) -> Column:
    """JSON type from the `schema_of_variant` text of `value` (see `json_kind`)."""
    as_double = F.try_variant_get(value, "$", "double")
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(schema == "VOID", "null")
            .when(schema == "BOOLEAN", "boolean")
            .when(schema == "STRING", "string")
            .when(schema.startswith("OBJECT"), "object")
            .when(schema.startswith("ARRAY"), "array")
            .when(schema.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), "integer")
            .when(schema.startswith("DECIMAL(") & schema.endswith(",0)"), "integer")
            .when(schema.isin("DOUBLE", "FLOAT") & (as_double == F.floor(as_double)), "integer")
            .otherwise("number"))


def json_kind(value: Column) -> Column:
    """JSON type of a VARIANT value: 'array', 'boolean', 'integer' (a number without a
    fraction), 'null', 'number' (with a fraction), 'object' or 'string'. A missing
    value (SQL null) gives null."""
    return kind_from_schema(F.schema_of_variant(value), value)


def typed_fields(record: Column) -> Column:
    """map<string, struct<kind, v>>: each field of a record with its JSON type.

    Higher-order functions get no common-subexpression elimination, so the type of
    each value is computed once here and then only read.
    """
    with_schema = F.transform_values(
        record, lambda k, v: F.struct(F.schema_of_variant(v).alias("s"), v.alias("v")))
    return F.transform_values(
        with_schema, lambda k, sv: F.struct(kind_from_schema(sv["s"], sv["v"]).alias("kind"),
                                            sv["v"].alias("v")))


def fits_kind(column_kind: Column, kind: Column, value: Column) -> Column:
    """Whether a column of `column_kind` can hold a JSON value of type `kind` (see `fits`)."""
    scalar = kind.isin("string", "integer", "number", "boolean")
    return (F.when(kind == "null", True)
            .when(column_kind == "string", scalar)
            .when(column_kind == "bigint",
                  (kind == "integer") & F.try_variant_get(value, "$", "bigint").isNotNull())
            .when(column_kind == "int",
                  (kind == "integer") & F.try_variant_get(value, "$", "int").isNotNull())
            .when(column_kind == "fractional", kind.isin("integer", "number"))
            .when(column_kind == "boolean", kind == "boolean")
            .when(column_kind == "array", kind == "array")
            .when(column_kind == "struct", kind == "object")
            .otherwise(True))


def fits(column_kind: Column, value: Column) -> Column:
    """Whether a table column of `column_kind` (see `userpulse.model.column_kind`) can
    hold the JSON `value`: null fits anything; text never fits a number or boolean;
    a fraction never fits an integer; objects and arrays never fit a scalar; a scalar
    never fits a list or struct."""
    return fits_kind(column_kind, json_kind(value), value)


def keeps(data_type: T.DataType, value: Column, path: str = "$") -> Column:
    """Whether a column of `data_type` stores the JSON at `path` of `value` without changing
    it, nested values included: 1.239 is not kept by DECIMAL(18,2), nor "x7" by BIGINT.

    Null and absent values are kept by any column. A floating-point column keeps the number
    nearest to the one given. Fields that a struct does not declare are not looked at.
    """
    get = lambda as_type: F.try_variant_get(value, path, as_type)
    nothing = get("variant").isNull() | F.is_variant_null(get("variant"))
    typed = get(data_type.simpleString())
    if isinstance(data_type, T.StructType):
        kept = get("struct<>").isNotNull()
        for field in data_type.fields:
            kept = kept & keeps(field.dataType, value, f'{path}["{field.name}"]')
    elif isinstance(data_type, T.ArrayType):
        kept = F.forall(get(ARRAY), lambda item: keeps(data_type.elementType, item))
    elif isinstance(data_type, T.IntegralType | T.DecimalType):
        whole_digits = 20 if isinstance(data_type, T.IntegralType) else data_type.precision - data_type.scale
        kept = (get(f"decimal(38,{38 - whole_digits})") == typed) & (F.schema_of_variant(get("variant")) != "STRING")
    elif isinstance(data_type, T.FractionalType | T.BooleanType):
        kept = typed.isNotNull() & (F.schema_of_variant(get("variant")) != "STRING")
    else:
        return typed.isNotNull() | nothing
    return F.coalesce(kept, F.lit(False)) | nothing


def _object_types(fields: dict[str, str]) -> str:
    """Pattern of an object's type whose fields are among `fields`, each null or of a type in its pattern."""
    named = "|".join(f"{name}: (?:VOID|{types})" for name, types in fields.items() if re.fullmatch("[A-Za-z_][A-Za-z0-9_]*", name))
    return f"OBJECT<(?:(?:{named})(?:, |(?=>)))*+>"


def fitting_types(columns: dict[str, str]) -> str:
    """Pattern of the types of records that have no problem with a table's `columns` (name to kind), as
    far as types can tell. A record of another type may still have none (see `record_problem`)."""
    return _object_types({name: _FITTING[kind] for name, kind in columns.items()
                          if kind in _FITTING and (name != "id" or kind == "bigint")})


def fitting_of(catalog: DataFrame) -> Column:
    """The column `fitting` of a catalog; null for one without it, whose records are all checked one by one."""
    return F.col("fitting") if "fitting" in catalog.columns else F.lit(None).cast("string")


def surely_fit(value: Column, records: Column, columns: Column, fitting: Column) -> Column:
    """Whether a look at the common type of all `records` (array<variant>) tells that none has a problem
    (see `record_problem`); if false, each has to be checked. `value` is the one record, or the JSON
    array of all. `fitting` comes from `fitting_types`.

    Types are found once for a page. That costs a small part of checking field by field.
    """
    wanted = F.concat(F.lit("^(?:ARRAY<"), fitting, F.lit(">|"), fitting, F.lit(")$"))
    typed = F.regexp_substr(F.schema_of_variant(value), wanted).isNotNull()
    narrow = F.map_keys(F.map_filter(columns, lambda name, kind: kind == "int"))
    in_range = lambda r: F.forall(narrow, lambda name: F.coalesce(
        F.try_variant_get(r, F.concat(F.lit("$."), name), "bigint").between(-2**31, 2**31 - 1), F.lit(True)))
    return F.coalesce(typed & F.forall(records, lambda r: checked_id(r).isNotNull() & in_range(r)), F.lit(False))


def _kept_types(data_type: T.DataType) -> str:
    """Pattern of the types whose every value a column of `data_type` stores unchanged; there may be others."""
    if isinstance(data_type, T.StructType):
        return _object_types({f.name: _kept_types(f.dataType) for f in data_type})
    if isinstance(data_type, T.ArrayType):
        return f"ARRAY<(?:VOID|{_kept_types(data_type.elementType)})>"
    if isinstance(data_type, T.DecimalType):
        any_of = lambda numbers: "|".join(map(str, numbers))
        return rf"DECIMAL\((?:{any_of(range(data_type.precision - data_type.scale + 1))}),(?:{any_of(range(data_type.scale + 1))})\)"
    return {T.StringType: "STRING", T.LongType: "BIGINT", T.DoubleType: _NUMBER, T.BooleanType: "BOOLEAN"}.get(type(data_type), "(?!)")


def _widened(schema: T.StructType) -> tuple[list[T.StructField], T.StructType]:
    """The columns narrower than a JSON integer, and the schema with those as wide as one."""
    narrow = [f for f in schema if isinstance(f.dataType, T.IntegerType | T.ShortType | T.ByteType)]
    return narrow, T.StructType([T.StructField(f.name, T.LongType() if f in narrow else f.dataType) for f in schema])


def surely_kept(schema: T.StructType, value: Column, records: Column) -> Column:
    """Whether the common type of all `records` (array<variant>) tells that a table stores each of them
    unchanged; if false, each has to be looked at (see `keeps_record`). `value` is the JSON array of all."""
    narrow, wide = _widened(schema)
    sure = F.schema_of_variant(value).rlike(f"^ARRAY<{_kept_types(wide)}>$")
    for f in narrow:
        sure = sure & F.forall(records, lambda r: keeps(f.dataType, r, f'$["{f.name}"]'))
    return F.coalesce(sure, F.lit(False))


def keeps_record(schema: T.StructType, value: Column) -> Column:
    """`keeps` for a whole record. Only where its type leaves the answer open, or a column is narrower
    than a JSON integer, are its values looked at."""
    narrow, wide = _widened(schema)
    sure = F.schema_of_variant(value).rlike(f"^{_kept_types(wide)}$")
    for f in narrow:
        sure = sure & keeps(f.dataType, value, f'$["{f.name}"]')
    return F.when(sure, True).otherwise(keeps(schema, value))


def checked_id(value: Column) -> Column:
    """The `id` of a record (VARIANT) that is known to have an integer there."""
    return F.try_variant_get(value, "$.id", "bigint")


def integer_id(record: Column) -> Column:
    """The record's `id` as BIGINT when it is present, non-null and a whole number that
    fits a long; otherwise null. `record` is a map<string, variant>."""
    value = F.try_element_at(record, F.lit("id"))
    return F.when(json_kind(value) == "integer", F.try_variant_get(value, "$", "bigint"))


def record_problem(record: Column, columns: Column) -> Column:
    """First problem of one record against a table's columns, or null when it is fine.

    `record` is the element as map<string, variant> (null when the element is not an
    object) and `columns` a map<string, string> of column name to kind.
    Problems, in order: 'missing_id', 'bad_type', 'extra_field'.
    """
    typed = typed_fields(record)
    bad_type = F.exists(F.map_entries(typed), lambda kv: F.map_contains_key(columns, kv["key"])
                        & ~fits_kind(F.try_element_at(columns, kv["key"]),
                                     kv["value"]["kind"], kv["value"]["v"]))
    extra = F.exists(F.map_keys(record), lambda k: ~F.map_contains_key(columns, k))
    return (F.when(record.isNull() | integer_id(record).isNull(), "missing_id")
            .when(bad_type, "bad_type")
            .when(extra, "extra_field"))


def comparable(text: Column) -> Column:
    """A text that two JSON texts have in common exactly if their values are equal: keys in name
    order, no white space, and whole numbers without a fraction. (Numbers in exponent form are
    compared as doubles.)"""
    return F.regexp_replace(F.to_json(F.parse_json(text)), r'("(?:[^"\\]|\\.)*+")|(?<=\d)\.0+(?![\dE])', "$1")
