"""Set operations on small lists, including the classic three-user example."""

from tessera.operators import sets


def items(spark, values):
    return spark.createDataFrame([(v,) for v in values], "item string")


def bag(df):
    return sorted((r.item is None, r.item or "") for r in df.collect())


def test_two_user_overlaps(spark):
    u1, u2 = items(spark, ["m1", "m2", "m3"]), items(spark, ["m2", "m3", "m4", "m5"])
    assert bag(sets.intersect(u1, u2)) == bag(items(spark, ["m2", "m3"]))
    assert bag(sets.union_distinct(u1, u2)) == bag(items(spark, ["m1", "m2", "m3", "m4", "m5"]))
    only1, only2 = sets.exclusive_items(u1, u2, "item")
    assert bag(only1) == bag(items(spark, ["m1"]))
    assert bag(only2) == bag(items(spark, ["m4", "m5"]))
    assert sets.union_all(u1, u2).count() == 7


def test_subtract_keeps_duplicates_and_matches_null(spark):
    a = items(spark, ["a", "a", "b", "b", "c", "c", None])
    b = items(spark, ["b", None])
    assert bag(sets.subtract(a, b, "item")) == bag(items(spark, ["a", "a", "c", "c"]))


def test_recommendations_for_three_users(spark):
    rows = [(0, 1, m) for m in ["m1", "m2", "m3"]] + [(0, 2, m) for m in ["m2", "m3", "m4", "m5"]]
    rows += [(0, 3, m) for m in ["m1", "m3", "m5"]]
    # A two-user cohort, a one-user cohort, a member with only a null item, and repeats.
    rows += [(7, 70, "x"), (7, 70, "x"), (7, 71, "y"), (8, 80, "z"), (9, 90, "q"), (9, 91, None), (9, 92, "q")]
    df = spark.createDataFrame(rows, "cohort_id long, user_id long, item string")
    got = sorted(tuple(r) for r in sets.recommend_missing(df, "cohort_id", "user_id", "item").collect())
    assert got == [(0, 1, "m5"), (0, 2, "m1"), (0, 3, "m2"), (7, 70, "y"), (7, 71, "x"), (9, 91, "q")]


def test_pair_overlap_counts_every_ordered_pair(spark):
    rows = [(1, 1, "a"), (1, 1, "b"), (1, 2, "b"), (1, 2, "c"), (1, 3, None), (2, 5, "a")]
    df = spark.createDataFrame(rows, "cohort_id long, user_id long, item string")
    got = {(r.user_a, r.user_b): (r.shared, r.only_a) for r in sets.pair_overlap(df, "cohort_id", "user_id", "item").collect()}
    assert got == {(1, 2): (1, 1), (2, 1): (1, 1), (1, 3): (0, 2), (3, 1): (0, 0), (2, 3): (0, 2), (3, 2): (0, 0)}
