"""Golden rows for both summaries on a small hand-built input.

The input is made up for the test. User 1 fans out 2 carts x 3 posts x 2 todos; user 2
has no todos; user 3 has no carts and a todo with a null flag; user 4 has no activity;
user 5 is loaded twice; user 6 has two last names. Carts 16 and 17 match no user.
"""

from decimal import Decimal

from userpulse.operators import summary

USERS = [(1, "Ana", "Ito"), (2, "Ben", "Roy"), (3, "Cy", "Oak"), (4, "Di", "Fox"),
         (5, "Eli", "Ng"), (5, "Eli", "Ng"), (6, "Flo", "Day"), (6, "Flo", "Kay")]
CARTS = [(11, 1, 2, 5, "100.00"), (12, 1, 1, 1, "50.50"), (13, 2, 3, 4, "200.00"),
         (14, 5, 1, 2, "10.00"), (15, 6, 1, 1, "7.00"), (16, 99, 9, 9, "999.00"),
         (17, None, 9, 9, "999.00")]
POSTS = [(21, 1, 4), (22, 1, 6), (23, 1, None), (24, 3, 7)]
TODOS = [(31, 1, True), (32, 1, False), (33, 3, None), (34, 5, True)]

D = Decimal
AS_CODED = {
    (1, "Ana", "Ito"): (18, 36, D("903.00"), 12, 40, 12, 6, 6),
    (2, "Ben", "Roy"): (3, 4, D("200.00"), 0, None, 0, 0, 1),
    (5, "Eli", "Ng"): (2, 4, D("20.00"), 0, None, 2, 2, 0),
    (6, "Flo", "Day"): (1, 1, D("7.00"), 0, None, 0, 0, 1),
    (6, "Flo", "Kay"): (1, 1, D("7.00"), 0, None, 0, 0, 1),
    (3, "Cy", "Oak"): (None, None, None, 1, 7, 1, 0, 1),
    (4, "Di", "Fox"): (None, None, None, 0, None, 0, 0, 1),
}
DOCUMENTED = {
    (2, "Ben", "Roy"): (3, 4, D("200.00"), 0, None, 0, 0, 0),
    (1, "Ana", "Ito"): (3, 6, D("150.50"), 3, 10, 2, 1, 1),
    (5, "Eli", "Ng"): (1, 2, D("10.00"), 0, None, 1, 1, 0),
    (6, "Flo", "Day"): (1, 1, D("7.00"), 0, None, 0, 0, 0),
    (6, "Flo", "Kay"): (1, 1, D("7.00"), 0, None, 0, 0, 0),
    (3, "Cy", "Oak"): (None, None, None, 1, 7, 1, 0, 1),
    (4, "Di", "Fox"): (None, None, None, 0, None, 0, 0, 0),
}


def _tables(spark, times=1):
    users = spark.createDataFrame(USERS * times, "id bigint, firstName string, lastName string")
    carts = spark.createDataFrame(
        [(i, u, p, q, D(t)) for i, u, p, q, t in CARTS] * times,
        "id bigint, userId bigint, totalProducts bigint, totalQuantity bigint, total decimal(18,2)")
    posts = spark.createDataFrame(POSTS * times, "id bigint, userId bigint, reactions bigint")
    todos = spark.createDataFrame(TODOS * times, "id bigint, userId bigint, completed boolean")
    return users, carts, posts, todos


def _rows(df):
    return [(tuple(r)[:3], tuple(r)[3:]) for r in df.orderBy(*summary.summary_order()).collect()]


def test_as_coded_summary_golden(spark):
    got = _rows(summary.user_activity_summary(*_tables(spark)))
    assert [k for k, _ in got] == list(AS_CODED)
    assert dict(got) == AS_CODED


def test_documented_totals_golden(spark):
    got = _rows(summary.user_activity_totals(*_tables(spark)))
    assert [k for k, _ in got] == list(DOCUMENTED)
    assert dict(got) == DOCUMENTED


def test_loading_twice_compounds_as_coded_measures(spark):
    once = dict(_rows(summary.user_activity_summary(*_tables(spark))))
    twice = dict(_rows(summary.user_activity_summary(*_tables(spark, times=2))))
    factor = {1: 16, 3: 8, 5: 8, 2: 4, 6: 4, 4: 2}
    for key, measures in once.items():
        f = factor[key[0]]
        assert twice[key] == tuple(None if m is None else m * f for m in measures)


def test_totals_changes(spark):
    from userpulse.operators.insights import totals_changes
    users, carts, posts, todos = _tables(spark)
    before = summary.user_activity_totals(users, carts, posts, todos)
    # Made-up next-day rows: a new cart for user 4 and a new user 7.
    more_carts = carts.unionByName(spark.createDataFrame(
        [(18, 4, 1, 1, D("5.00"))], carts.schema))
    more_users = users.unionByName(spark.createDataFrame([(7, "Gus", None)], users.schema))
    after = summary.user_activity_totals(more_users, more_carts, posts, todos)
    got = {tuple(r)[:4]: (r.total_amount_before, r.total_amount_after, r.total_amount_change)
           for r in totals_changes(before, after).collect()}
    assert got == {(4, "Di", "Fox", "changed"): (None, D("5.00"), D("5.00")),
                   (7, "Gus", None, "new"): (None, None, 0)}
