"""A plain-Python restatement of the page and line verdict rules, used as a brute-force
reference for the Spark expressions."""

import json
from decimal import Decimal

COLUMN_KINDS_BY_SPARK_TYPE = {
    "string": "string", "date": "string", "timestamp": "string", "bigint": "bigint",
    "int": "int", "smallint": "int", "tinyint": "int", "boolean": "boolean",
    "double": "fractional", "float": "fractional",
}


def spark_kind(simple_type: str) -> str:
    if simple_type.startswith("decimal"):
        return "fractional"
    if simple_type.startswith("array"):
        return "array"
    if simple_type.startswith("struct") or simple_type.startswith("map"):
        return "struct"
    return COLUMN_KINDS_BY_SPARK_TYPE.get(simple_type, "any")


def parse(text):
    if text is None:
        return None, False
    try:
        return json.loads(text, parse_float=Decimal), True
    except ValueError:
        return None, False


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, str):
        return "string"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, Decimal):
        return "integer" if v == v.to_integral_value() else "number"
    if isinstance(v, list):
        return "array"
    return "object"


def fits(col_kind, v):
    k = kind(v)
    if k == "null":
        return True
    if col_kind == "string":
        return k in ("string", "integer", "number", "boolean")
    if col_kind == "bigint":
        return k == "integer" and -2**63 <= int(v) < 2**63
    if col_kind == "int":
        return k == "integer" and -2**31 <= int(v) < 2**31
    if col_kind == "fractional":
        return k in ("integer", "number")
    if col_kind == "boolean":
        return k == "boolean"
    if col_kind == "array":
        return k == "array"
    if col_kind == "struct":
        return k == "object"
    return True


def record_problem(rec, columns):
    if not isinstance(rec, dict):
        return "missing_id"
    rid = rec.get("id")
    if kind(rid) != "integer" or not (-2**63 <= int(rid) < 2**63):
        return "missing_id"
    if any(k in columns and not fits(columns[k], v) for k, v in rec.items()):
        return "bad_type"
    if any(k not in columns for k in rec):
        return "extra_field"
    return None


def page_verdict(entity, status, body, columns):
    if status != 200:
        return "bad_status", None
    env, ok = parse(body)
    if not ok or not isinstance(env, dict):
        return "malformed", None
    arr = env.get(entity)
    if not isinstance(arr, list):
        return "missing_collection", None
    if not arr:
        return "empty", 0
    problems = [record_problem(r, columns) for r in arr]
    for p in ("missing_id", "bad_type", "extra_field"):
        if p in problems:
            return p, len(arr)
    return "ok", len(arr)


def line_verdict(line, columns):
    text = line[1:] if line.startswith("﻿") else line
    text = text.rstrip(" \t\n\r\x0b\x0c")
    if text == "":
        return None
    rec, ok = parse(text)
    if not ok or not isinstance(rec, dict):
        return "malformed"
    return record_problem(rec, columns) or "ok"
