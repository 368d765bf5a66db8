"""Versions of records, whatever order their pages are merged in."""

import itertools
from datetime import date, datetime

from pyspark.sql import functions as F

from userpulse.functions.json_values import comparable

ATTEMPTS = "entity string, run_date date, batch_id bigint, attempt int, url string, requested_at timestamp, status int, body string, error string"


def page(batch, hour, *records):  # made-up pages for the test
    return "carts", date(2024, 1, 1), batch, 1, "", datetime(2024, 1, 1, hour), 200, '{"carts":[%s]}' % ",".join(records), None


PAGES = [page(1, 1, '{"id":1,"a":1,"b":"x.0"}', '{"id":2,"a":null}'), page(2, 3, '{"b":"x.0", "a":1.0,"id":1}'),
         page(3, 5, '{"id":1,"a":1,"b":"x"}', '{"id":2}'), page(4, 7, '{"id":1,"a":1e0,"b":"x.0"}', '{"id":1,"a":1,"b":"x.0"}')]


def test_equal_json_is_told(spark):
    groups = [['{"a":1,"b":[1.50,"1.0"]}', '{ "b": [15e-1, "1.0"], "a": 1.00 }', '{"a":1e0,"b":[1.5,"1.0"]}'], ['{"a":1,"b":[1.50,"1"]}'],
              ['"a\\".0"', '"a\\u0022.0"'], ['"a\\""'], ["10.01"], ["1001", "1001.0"], ["100", "1e2"], ["-0.5"], ["null"], ['"' + 'a\\n' * 60_000 + '"'], ['"é"', '"\\u00e9"']]
    rows = [(i, t) for i, texts in enumerate(groups) for t in texts]
    found = spark.createDataFrame(rows, "g int, t string").select("g", comparable(F.col("t")).alias("c")).distinct().collect()
    assert len(found) == len(groups) == len({r.c for r in found})
