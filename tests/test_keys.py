"""Dense ids and positions do not depend on partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from zoneflow.operators.keys import assign_ids, next_id, positions


def test_assign_ids_dense_and_independent_of_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("k"))
    a = assign_ids(df, ["k"], 100, buckets=13)
    b = assign_ids(df.repartition(11), ["k"], 100, buckets=13)
    rows = a.df.agg(F.min("t_id"), F.max("t_id"), F.countDistinct("t_id")).first()
    assert tuple(rows) == (100, 5099, 5000)
    assert (a.count, a.rows, a.end) == (5000, 5000, 5100)
    assert a.df.exceptAll(b.df).count() == 0


def test_weighted_ids_reserve_consecutive_ranges(spark):
    df = spark.createDataFrame([(k, k % 4) for k in range(1, 300)], "k bigint, n bigint").filter("n > 0")
    got = assign_ids(df, ["k"], 1, id_col="first", weight="n", buckets=5)
    spans = sorted((r.first, r.first + r.n) for r in got.df.collect())
    assert spans[0][0] == 1 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    assert spans[-1][1] == got.end and got.count == sum(k % 4 for k in range(1, 300))


def test_positions_follow_order_with_nulls_last(spark):
    rows = [(i, None if i % 5 == 0 else i % 3) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "t_id bigint, k int")
    got = positions(df, [F.col("k").asc_nulls_last(), F.col("t_id").asc()], buckets=4).collect()
    by_pos = [r.t_id for r in sorted(got, key=lambda r: r.position)]
    expected = [t for t, _ in sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0]))]
    assert by_pos == expected
    assert sorted(r.position for r in got) == list(range(1, 200))


def test_next_id(spark):
    a = spark.createDataFrame([(3,), (9,)], "t_id bigint")
    b = spark.createDataFrame([], "t_id bigint")
    assert next_id([a, b]).first().next_id == 10
    assert next_id([b, b]).first().next_id is None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-10**12, 10**12), min_size=0, max_size=60, unique=True),
       st.integers(1, 9), st.integers(1, 5), st.integers(0, 1000))
def test_ids_are_dense_for_any_keys_and_partitioning(spark, keys, buckets, parts, start):
    df = spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(parts)
    got = assign_ids(df, ["k"], start, buckets=buckets)
    ids = sorted(r.t_id for r in got.df.collect())
    assert ids == list(range(start, start + len(keys)))
    assert got.count == len(keys)
