"""Column types found in the records themselves, for tables whose columns nobody declared.

A profile counts what each top-level field holds: one row per column, with how many booleans,
whole numbers, other numbers, texts, lists and structs it has, and the most digits before and after
the decimal point. Profiles of several loads add up to the profile of all their records, so columns
appear and widen in whatever order the loads come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from userpulse.functions import json_values as J

KINDS = ("boolean", "integer", "number", "string", "array", "object")
PROFILE = ["column_name", *KINDS, "whole_digits", "decimals"]
NO_DECIMAL = 99  # digits of a number that no DECIMAL holds, as 1e-300


def column_profile(records: DataFrame) -> DataFrame:
    """The profile (columns PROFILE) of the VARIANT objects in `records.value`, per entity.

    Fields are counted where they are; partial counts are merged, so a field that every record has
    costs each task one row.
    """
    fields = records.select("entity", F.explode(J.as_object(F.col("value"))).alias("column_name", "v"))
    typed = fields.withColumn("type", F.schema_of_variant("v")).withColumn("kind", J.kind_from_schema(F.col("type"), F.col("v")))
    digits = lambda part: F.regexp_extract("type", r"DECIMAL\((\d+),(\d+)\)", part).try_cast("int")
    # A DECIMAL of 19 whole digits is too large for BIGINT, or it would be one.
    whole = (F.when(F.col("type").startswith("DECIMAL"), F.when(digits(1) - digits(2) == 19, 20).otherwise(digits(1) - digits(2)))
             .when(F.col("type").isin("DOUBLE", "FLOAT"), NO_DECIMAL).when(F.col("kind") == "integer", 19))
    return typed.groupBy("entity", "column_name").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in KINDS],
        F.coalesce(F.max(whole), F.lit(0)).alias("whole_digits"),
        F.coalesce(F.max(F.when(F.col("type").startswith("DECIMAL"), digits(2))), F.lit(0)).alias("decimals"))


def merged_profile(profiles: DataFrame) -> DataFrame:
    """The profile of all records that `profiles` were made of, per entity."""
    return profiles.groupBy("entity", "column_name").agg(
        *[F.sum(k).alias(k) for k in KINDS], F.max("whole_digits").alias("whole_digits"), F.max("decimals").alias("decimals"))


def column_kind() -> Column:
    """What a profiled column holds: 'boolean', 'integer', 'number', 'string', 'list' or 'struct';
    'string' where kinds mix or nothing is known."""
    filled = lambda *kinds: sum((F.col(k) for k in KINDS if k not in kinds), F.lit(0)) == 0
    return (F.when(filled(), "string").when(filled("boolean"), "boolean").when(filled("integer"), "integer")
            .when(filled("integer", "number"), "number").when(filled("array"), "list").when(filled("object"), "struct").otherwise("string"))


def column_type(column: Row) -> str:
    """The narrowest type that holds every value of a profiled column unchanged. Lists and structs
    stay whole as VARIANT; what no other type holds is text."""
    found = {k for k in KINDS if column[k]}
    if found == {"boolean"}:
        return "boolean"
    if found and found <= {"integer", "number"}:
        if not column.decimals and column.whole_digits <= 19:
            return "bigint"
        return f"decimal(38,{column.decimals})" if column.whole_digits + column.decimals <= 38 else "string"
    return "variant" if found in ({"array"}, {"object"}) else "string"


def column_value(name: str, data_type: str) -> Column:
    """The field `name` of the VARIANT map `fields` as a column of `data_type`; JSON null is null."""
    v = F.try_element_at("fields", F.lit(name))
    if data_type == "variant":
        value = F.when(~F.is_variant_null(v), v)
    elif data_type == "string":
        value = F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string")).when(~F.is_variant_null(v), F.to_json(v))
    else:
        value = F.try_variant_get(v, "$", data_type)
    return value.alias(name)


def widened(name: str, old: str, new: str) -> Column:
    """A column of type `old`, as loaded, as the wider type that later loads made it."""
    column = F.col("`" + name.replace("`", "``") + "`")
    return (column if old == new else F.to_json(column) if old == "variant" else column.cast(new)).alias(name)
