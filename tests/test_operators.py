"""Generic operators against brute-force forms."""

from pyspark.sql import functions as F

from vitrine.operators.constraints import check_length, check_primary_key
from vitrine.operators.nested import expand_struct, explode_children, explode_nested
from vitrine.operators.profiling import distinct_counts, join_fanout
from vitrine.operators.relational import inner_join, join_all, zip_by_position


def test_join_fanout_equals_join_sizes(spark):
    a = spark.createDataFrame([(k % 5,) for k in range(40)], "k int").withColumn("a", F.lit(1))
    b = spark.createDataFrame([(k % 7,) for k in range(30)], "k int").withColumn("b", F.lit(1))
    c = spark.createDataFrame([(k % 3,) for k in range(9)] + [(None,)], "k int").withColumn("c", F.lit(1))
    got = {r.name: r.rows for r in join_fanout({"a": a, "b": b, "c": c}, "k",
                                               [("ab", ("a", "b")), ("abc", ("ab", "c"))]).collect()}
    assert got["ab"] == a.join(b, "k").count()
    assert got["abc"] == join_all(a, [b, c], "k").count()
    assert (got["a"], got["b"], got["c"]) == (40, 30, 10)


def test_zip_by_position_pads_shorter_side(spark):
    left = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "o int, l string")
    right = spark.createDataFrame([(9, "x")], "p int, r string")
    rows = sorted(tuple(r) for r in zip_by_position(left, right, ["o"], ["p"])
                  .select("position", "l", "r").collect())
    assert rows == [(0, "a", "x"), (1, "b", None), (2, "c", None)]


def test_inner_join_suffixes_clashes(spark):
    left = spark.createDataFrame([(1, "a")], "k int, v string")
    right = spark.createDataFrame([(1, "b"), (1, "c")], "k int, v string")
    out = inner_join(left, right, ["k"])
    assert out.columns == ["k", "v_x", "v_y"] and out.count() == 2


def test_nested_explodes(spark):
    df = spark.createDataFrame([(1, [{"r": [1, 2]}, {"r": []}]), (2, None)],
                               "id int, m array<struct<r: array<int>>>")
    assert explode_children(df, "m", ["id"]).count() == 3
    rows = sorted((r.id, r.outer_pos, r.inner_pos) for r in explode_nested(df, "m", "r", ["id"])
                  .collect())
    assert rows == [(1, 0, 0), (1, 0, 1), (1, 1, None), (2, None, None)]
    s = spark.createDataFrame([(1, {"a": 1, "b": {"c": 2}}), (2, None)], "id int, o struct<a:int,b:struct<c:int>>")
    assert expand_struct(s, "o").columns == ["id", "a", "b"]


def test_key_and_length_checks(spark):
    df = spark.createDataFrame([("a", "é" * 3), ("a", "x"), (None, "yy"), ("b", "z")], "k string, t string")
    bad = {r.k: r.rows for r in check_primary_key(df, ["k"]).collect()}
    assert bad == {"a": 2, None: 1}
    assert [r.t for r in check_length(df, {"t": 2}).collect()] == ["é" * 3]
    assert check_length(df, {"t": 5}, unit="bytes").count() == 1


def test_distinct_counts(spark):
    df = spark.createDataFrame([("a", 1), ("A", 1), (None, 2)], "s string, n int")
    got = {r.column_name: (r.distinct_values, r.rows) for r in
           distinct_counts(df, with_rows=True).collect()}
    assert got == {"s": (2, 3), "n": (2, 3)}


def test_salted_join_equals_plain_join(spark):
    from vitrine.operators.relational import salted_join
    left = spark.createDataFrame([("hot" if i % 2 else f"k{i % 7}", i) for i in range(200)],
                                 "k string, a int")
    right = spark.createDataFrame([("hot", j) for j in range(5)] + [("k0", 9), ("none", 1)],
                                  "k string, b int")
    salted = salted_join(left, right, "k", chunk=10)
    assert sorted(salted.select("k", "a", "b").collect()) == \
        sorted(left.join(right, "k").select("k", "a", "b").collect())
