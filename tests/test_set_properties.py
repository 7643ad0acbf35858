"""Set operators and cohort jobs agree with brute-force Python on random
attendance lists with repeats, nulls and case variants."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import sets

ITEMS = st.sampled_from(["m1", "m2", "M2", "m3", "m4", None])
ROWS = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 4), ITEMS), min_size=0, max_size=40)
SCHEMA = "cohort_id long, user_id long, item string"


def frame(spark, rows):
    # user ids are made unique per cohort so a user belongs to one cohort
    return spark.createDataFrame([(c, c * 10 + u, i) for c, u, i in rows], SCHEMA)


def brute_recommend(rows):
    held, members = {}, {}
    for c, u, i in rows:
        uid = c * 10 + u
        members.setdefault(c, set()).add(uid)
        if i is not None:
            held.setdefault((c, uid), set()).add(i)
    out = set()
    for c, us in members.items():
        if len(us) < 2:
            continue
        for u in us:
            others = [held.get((c, o), set()) for o in us if o != u]
            common = set.intersection(*others) if others else set()
            for i in common - held.get((c, u), set()):
                out.add((c, u, i))
    return out


def brute_pairs(rows):
    held, members = {}, {}
    for c, u, i in rows:
        uid = c * 10 + u
        members.setdefault(c, set()).add(uid)
        if i is not None:
            held.setdefault(uid, set()).add(i)
    out = {}
    for c, us in members.items():
        for a in us:
            for b in us:
                if a != b:
                    ha, hb = held.get(a, set()), held.get(b, set())
                    out[(c, a, b)] = (len(ha & hb), len(ha - hb))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS)
def test_cohort_jobs_match_brute_force(spark, rows):
    df = frame(spark, rows)
    got = {tuple(r) for r in sets.recommend_missing(df, "cohort_id", "user_id", "item").collect()}
    assert got == brute_recommend(rows)
    pairs = {(r.cohort_id, r.user_a, r.user_b): (r.shared, r.only_a) for r in sets.pair_overlap(df, "cohort_id", "user_id", "item").collect()}
    assert pairs == brute_pairs(rows)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ITEMS, max_size=15), st.lists(ITEMS, max_size=15))
def test_bag_operations_match_brute_force(spark, a_items, b_items):
    a = spark.createDataFrame([(i,) for i in a_items], "item string")
    b = spark.createDataFrame([(i,) for i in b_items], "item string")

    def bag(df):
        return Counter(r.item for r in df.collect())

    assert bag(sets.subtract(a, b, "item")) == Counter(i for i in a_items if i not in set(b_items))
    assert bag(sets.intersect(a, b)) == Counter(set(a_items) & set(b_items))
    assert bag(sets.union_distinct(a, b)) == Counter(set(a_items) | set(b_items))
    assert bag(sets.union_all(a, b)) == Counter(a_items) + Counter(b_items)
