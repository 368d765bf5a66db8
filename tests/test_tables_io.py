"""NDJSON round trips, strict reads, raw-table conformance and cursor merging."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Row
from userpulse.sources.ndjson import read_ndjson, write_ndjson
from userpulse.sources.tables import current_table, name_table, replace_table

SCHEMA = "id bigint, name string, total decimal(18,2), done boolean, tags array<string>"

rows = st.lists(st.tuples(
    st.integers(-2**63, 2**63 - 1),
    st.one_of(st.none(), st.text(max_size=20)),
    st.one_of(st.none(), st.decimals(min_value=-10**6, max_value=10**6, places=2,
                                     allow_nan=False, allow_infinity=False)),
    st.one_of(st.none(), st.booleans()),
    st.one_of(st.none(), st.lists(st.text(max_size=5), max_size=3))), max_size=20)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_ndjson_round_trip(spark, tmp_path_factory, data):
    path = str(tmp_path_factory.mktemp("nd") / "t")
    df = spark.createDataFrame(data, SCHEMA)
    write_ndjson(df, path)
    back = read_ndjson(spark, path, SCHEMA)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_strict_read_fails_on_a_truncated_line(spark, tmp_path):
    path = tmp_path / "bad"
    path.mkdir()
    # Made-up NDJSON for the test; the last line is cut off.
    (path / "part.json").write_text('{"id": 1}\n{"id": 2, "name": "x"}\n{"id": 3, "na', "utf-8")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_ndjson(spark, str(path), "id bigint, name string").collect()
    assert read_ndjson(spark, str(path), "id bigint, name string", strict=False).count() == 3


def test_a_stopped_replacement_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    assert current_table(spark, path) is None
    one, two = (spark.createDataFrame([(n,)], "n int") for n in (1, 2))
    name_table(spark, replace_table(one, path), "made_up_reports", "numbers")
    (tmp_path / "table" / "v=2").mkdir()  # begun, never finished
    assert current_table(spark, path).collect() == spark.table("made_up_reports.numbers").collect() == [Row(n=1)]
    reading = current_table(spark, path)
    name_table(spark, replace_table(two, path), "made_up_reports", "numbers")
    assert current_table(spark, path).collect() == spark.sql("select * from made_up_reports.numbers").collect() == [Row(n=2)]
    assert reading.collect() == [Row(n=1)]  # who began to read the old one can read on
    spark.sql("drop view made_up_reports.numbers")
