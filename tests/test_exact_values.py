"""Values near the limits of their types, and JSON texts with more after the object."""

from pyspark.sql import functions as F

from userpulse.functions.json_values import parse_object
from userpulse.functions.thresholds import high
from userpulse.operators import insights


def test_only_a_whole_object_parses(spark):
    texts = {'{"id":1}': True, ' {"id":1} ': True, '{"id":1} x': False, '{"id":1}{"id":2}': False, '{"id":1},{"id":2}': False,
             '{"id":1}]': False, '{"id":1}],["end of text"': False, '{"id":1': False, '[1]': False, '': False, None: False}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_object(F.col("t")).isNotNull()).collect()] == list(texts.values())


def test_high_near_the_bigint_limit(spark):
    df = spark.createDataFrame([(2**62,), (2**62 + 1,), (2**62 + 5,), (0,), (None,)], "x bigint")
    assert [r[0] for r in df.select(high(df, "x")).collect()] == [False, False, True, False, False]


def test_top_customers_without_spending(spark):
    df = spark.createDataFrame([(1, "Ana", "Ito", 0), (2, "Ben", "Roy", 0)],
                               "user_id bigint, firstName string, lastName string, total_amount int")
    df = df.withColumn("total_amount", F.col("total_amount").cast("decimal(38,2)"))
    assert [(r.user_id, r.share) for r in insights.top_customers(df).collect()] == [(1, None), (2, None)]
