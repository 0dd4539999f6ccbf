"""Related products of wide sessions, and user segments against the best of all splits."""

from __future__ import annotations

import math
import random
from itertools import combinations

from shopbeat.operators.related import related_products, session_products, shared_sessions
from shopbeat.operators.segments import COUNTS, segment_users, user_segments

from .helpers import actions


def test_a_wide_session_is_counted_in_parts(spark):
    rng = random.Random(5)
    sessions = {"wide": set(range(1, 90)), **{f"s{n}": {rng.randint(1, 120) for _ in range(6)} for n in range(40)}}
    rows = [{"session_id": s, "click_category_id": 1, "click_product_id": p} for s, found in sessions.items() for p in found]
    expected = {}
    for found in sessions.values():
        for pair in combinations(sorted(found), 2):
            expected[pair] = expected.get(pair, 0) + 1
    clicked = session_products(actions(spark, *rows, *rows[:5], {"click_product_id": 0}))
    for size in (10, 500):
        got = {(r[0], r[1]): r[2] for r in shared_sessions(clicked, size).collect()}
        assert got == expected


def test_clicks_are_shuffled_before_repeats_are_removed(spark):
    clicked = session_products(actions(spark, {"session_id": "a", "click_category_id": 1, "click_product_id": 1}))
    plan = clicked._jdf.queryExecution().executedPlan().toString()
    # the plan lists its last step first: no task may gather products while it reads the actions
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")


def test_related_products_rank_by_similarity_then_id(spark):
    seen = {"a": [1, 2, 3], "b": [1, 2], "c": [4], "d": [1, 5]}
    rows = [{"session_id": s, "click_category_id": 1, "click_product_id": p} for s, found in seen.items() for p in found]
    got = [tuple(r) for r in related_products(actions(spark, *rows), 2).where("product_id in (1, 4)").collect()]
    assert sorted(got, key=lambda r: r[4]) == [(1, 2, 2, 2 / 3, 1), (1, 3, 1, 1 / 3, 2)]


def test_pairs_are_not_joined_and_each_direction_is_cut_alone(spark):
    found = related_products(actions(spark, {"session_id": "a", "click_category_id": 1, "click_product_id": 1}))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # the plan lists its last step first: sizes join the clicks, below the step that makes pairs of them
    above, _, below = plan.partition("Union")[2].partition("Generate explode")
    assert "Join" not in above and "Join" in below


def test_clicks_without_a_session_count_as_one_session(spark):
    rows = [{"session_id": s, "click_category_id": 1, "click_product_id": p}
            for s, found in {None: [1, 2, 2, 3], "": [1, 2], "a": [3]}.items() for p in found]
    clicks = actions(spark, *rows, *rows)
    for size in (1, 500):
        assert {tuple(r)[:3] for r in shared_sessions(session_products(clicks), size).collect()} == {
            (1, 2, 2), (1, 3, 1), (2, 3, 1)}
    assert {tuple(r) for r in related_products(clicks, 1).collect()} == {
        (1, 2, 2, 1.0, 1), (2, 1, 2, 1.0, 1), (3, 1, 1, 1 / 3, 1)}


def splits(items, k):
    """Every way to split ``items`` into ``k`` parts."""
    if len(items) == k or k == 1:
        yield [[i] for i in items] if len(items) == k else [items]
        return
    for rest in splits(items[1:], k):
        for n in range(k):
            yield [[items[0], *part] if i == n else part for i, part in enumerate(rest)]
    for rest in splits(items[1:], k - 1):
        yield [[items[0]], *rest]


def cost(part):
    center = [sum(x) / len(part) for x in zip(*part)]
    return sum(math.dist(point, center) ** 2 for point in part)


def test_segments_are_close_to_the_best_split(spark):
    for seed in range(3):
        rng = random.Random(seed)
        rows = [(n, *(int(math.exp(rng.uniform(0, 6))) for _ in COUNTS)) for n in range(9)]
        counts = spark.createDataFrame(rows, "user_id long, " + ", ".join(f"{c} long" for c in COUNTS))
        found = {}
        for row in segment_users(counts, COUNTS).collect():
            found.setdefault(row["segment"], []).append([math.log1p(x) for x in row[1:5]])
        assert sorted(found) == [1, 2, 3, 4, 5]
        points = [[math.log1p(x) for x in row[1:]] for row in rows]
        best = min(sum(map(cost, split)) for split in splits(points, 5))
        assert sum(map(cost, found.values())) <= 1.1 * best


def test_few_different_users_and_none(spark):
    rows = [{"user_id": u, "session_id": f"{u} {n}", "click_category_id": 3} for u in range(6) for n in range(1 + u % 3)]
    found = [tuple(r) for r in user_segments(actions(spark, *rows)).collect()]
    assert sorted(found) == [(u, 1 + u % 3, 1 + u % 3, 0, 0, 1 + u % 3) for u in range(6)]
    assert user_segments(actions(spark)).collect() == []
