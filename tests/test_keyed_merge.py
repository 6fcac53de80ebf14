"""Keyed merge: join types, collision winners, NULL keys, salting, argument checks."""

from collections import Counter

import pytest

from lablake.operators.keyed_merge import keyed_merge
from lablake.operators.skew import heavy_keys
from tests.helpers import rows_of

LEFT = [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
RIGHT = [(1, "x"), (1, None), (3, "y"), (None, "z")]


@pytest.fixture(scope="module")
def sides(spark):
    return (spark.createDataFrame(LEFT, "k int, v string"), spark.createDataFrame(RIGHT, "k int, v string"))


INNER = Counter({(1, "x"): 2, (1, None): 2, (None, "z"): 1})
EXPECTED = {
    "inner": INNER,
    "left": INNER + Counter({(2, "c"): 1}),
    "right": Counter({(1, "a"): 2, (1, "b"): 2, (None, "d"): 1, (3, "y"): 1}),
    "outer": INNER + Counter({(2, "c"): 1, (3, "y"): 1}),
}


@pytest.mark.parametrize("join_type", ["inner", "left", "right", "outer"])
@pytest.mark.parametrize("min_share", [0.001, 0.3, 0.9])
def test_join_types_follow_collision_and_null_rules(sides, join_type, min_share):
    left, right = sides
    out = keyed_merge(left, right, join_type, {"left": ["k"], "right": ["k"]}, min_share=min_share)
    assert out.columns == ["k", "v"]
    assert rows_of(out) == EXPECTED[join_type]


@pytest.mark.parametrize("salt_side", ["left", "right"])
def test_salting_either_side_gives_same_rows(sides, salt_side):
    left, right = sides
    out = keyed_merge(left, right, "outer", {"left": ["k"], "right": ["k"]}, salt_side=salt_side, min_share=0.2)
    assert rows_of(out) == EXPECTED["outer"]


def test_empty_key_lists_pair_everything(sides):
    left, right = sides
    out = keyed_merge(left, right, "inner", {"left": [], "right": []})
    assert out.count() == 16


def test_empty_side(spark, sides):
    left, _ = sides
    empty = spark.createDataFrame([], "k int, v string")
    assert rows_of(keyed_merge(left, empty, "left", {"left": ["k"], "right": ["k"]})) == Counter(LEFT)
    assert keyed_merge(left, empty, "inner", {"left": ["k"], "right": ["k"]}).count() == 0
    assert rows_of(keyed_merge(empty, left, "outer", {"left": ["k"], "right": ["k"]})) == Counter(LEFT)


def test_composite_and_renamed_keys(spark):
    a = spark.createDataFrame([("E", "1", "p"), ("E", None, "q"), ("F", "1", "r")], "ent string, pid string, x string")
    b = spark.createDataFrame([("E", "1", "s"), ("E", None, "t"), ("G", "1", "u")], "e2 string, p2 string, y string")
    out = keyed_merge(a, b, "outer", {"a": ["ent", "pid"], "b": ["e2", "p2"]}, left_name="a", right_name="b")
    assert out.columns == ["ent", "pid", "x", "e2", "p2", "y"]
    assert rows_of(out) == Counter({
        ("E", "1", "p", "E", "1", "s"): 1, ("E", None, "q", "E", None, "t"): 1,
        ("F", "1", "r", None, None, None): 1, (None, None, None, "G", "1", "u"): 1,
    })


def test_heavy_key_is_salted_and_exact(spark):
    # One key holds most rows of the right side.
    right = spark.createDataFrame([("hot", i) for i in range(500)] + [("cold", 1)], "k string, n int")
    left = spark.createDataFrame([("hot", "L1"), ("hot", "L2"), ("cold", "L3"), ("none", "L4")], "k string, tag string")
    out = keyed_merge(left, right, "left", {"l": ["k"], "r": ["k"]}, left_name="l", right_name="r", min_share=0.01)
    counts = Counter(r["tag"] for r in out.collect())
    assert counts == Counter({"L1": 500, "L2": 500, "L3": 1, "L4": 1})


def test_key_with_most_pairs_is_heavy(spark):
    # An empty key has 2 % of the rows of either side, but a quarter of all pairs.
    rows = [(str(i), i) for i in range(980)] + [("", i) for i in range(20)]
    side = spark.createDataFrame(rows, "k string, n int")
    assert heavy_keys(side, ["k"], 0.05) is None
    assert [tuple(r) for r in heavy_keys(side, ["k"], 0.05, other=side).collect()] == [("", 6)]
    out = keyed_merge(side, side, "right", {"left": ["k"], "right": ["k"]}, min_share=0.05)
    assert rows_of(out) == Counter(rows[:980]) + Counter({r: 20 for r in rows[980:]})


@pytest.mark.parametrize("keys,join_type,error", [
    (["k"], "inner", TypeError),
    ({}, "inner", ValueError),
    ({"left": ["k"]}, "inner", ValueError),
    ({"left": ["k"], "other": ["k"]}, "inner", ValueError),
    ({"left": ["k"], "right": []}, "inner", ValueError),
    ({"left": ["k"], "right": ["k"]}, "sideways", ValueError),
])
def test_argument_errors(sides, keys, join_type, error):
    left, right = sides
    with pytest.raises(error):
        keyed_merge(left, right, join_type, keys)


def test_salt_side_is_checked(sides):
    left, right = sides
    with pytest.raises(ValueError):
        keyed_merge(left, right, "inner", {"left": ["k"], "right": ["k"]}, salt_side="both")
