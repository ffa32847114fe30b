"""Row-order operators against brute-force versions over random small inputs."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from partstock.operators import rows as R

_ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(2, 12), st.integers(1, 3), st.booleans()),
    min_size=1,
    max_size=25,
    unique_by=lambda t: (t[0], t[1]),
)


@settings(max_examples=25, deadline=None)
@given(_ROWS, st.integers(1, 5))
def test_dense_ids_match_brute_force(spark, rows, block):
    old = R.BLOCK_ROWS
    R.BLOCK_ROWS = block
    try:
        df = spark.createDataFrame(
            [(f, r, n if keep else 0) for f, r, n, keep in rows], "_src_file string, _src_row long, w long"
        )
        got = {(x._src_file, x._src_row): x.id for x in R.dense_ids(df.repartition(3), "id", weight="w").collect()}
    finally:
        R.BLOCK_ROWS = old
    want, next_id = {}, 1
    for f, r, n, keep in sorted(rows):
        want[(f, r)] = next_id
        next_id += n if keep else 0
    assert got == want


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", None]), st.sampled_from(["a", "b"]), st.integers(1, 9)),
                min_size=1, max_size=20, unique_by=lambda t: (t[1], t[2])))
def test_first_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, _src_file string, _src_row long")
    got = {(x._src_file, x._src_row) for x in R.first_per_key(df, "k").filter(F.col("_first") & F.col("k").isNotNull()).collect()}
    best = {}
    for k, f, r in rows:
        if k is not None and (k not in best or (f, r) < best[k]):
            best[k] = (f, r)
    assert got == set(best.values())


def test_collapse_and_expand_round_trip(spark):
    df = spark.createDataFrame([("a", 2, "x"), ("a", 2, "x"), ("a", 3, None), ("b", 2, "y")] * 2,
                               "_src_file string, _src_row long, v string")
    folded = R.collapse_copies(df)
    assert sorted((r._src_file, r._src_row, r._copies) for r in folded.collect()) == [("a", 2, 4), ("a", 3, 2), ("b", 2, 2)]
    back = R.expand_copies(folded).drop(R.COPIES, R.COPY)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
