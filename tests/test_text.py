"""The cleaning rule: scalar cases, the JVM fast path against Python's NFKC, laws."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from partstock.functions import text as T

CASES = [
    ("　ＡＢ－１２\t", "AB-12"),
    ("A‐B", "A-B"),
    ("A‑B", "A-B"),
    ("ｶﾞ", "ガ"),
    ("①", "1"),
    ("−", "−"),
    ("ー", "ー"),
    (None, None),
    ("  ", None),
    ("\t", None),
    ("", None),
    ("x  y", "x  y"),
    ("Ab", "Ab"),
    ("\x1c1\x1f", "1"),
    (" A ", "A"),
    ("Ｎ１", "N1"),
]


@pytest.mark.parametrize("raw,want", CASES)
def test_clean_value(raw, want):
    assert T.clean_value(raw) == want


def test_clean_array_matches_scalar():
    raw = [c[0] for c in CASES]
    assert T.clean_array(pa.array(raw, pa.string())).to_pylist() == [T.clean_value(v) for v in raw]


def test_clean_column_matches_scalar(spark):
    raw = [c[0] for c in CASES]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(raw)], "i int, v string")
    got = dict(df.select("i", T.clean("v").alias("c")).collect())
    assert [got[i] for i in range(len(raw))] == [c[1] for c in CASES]


# Mixed strings: fast-path characters, white space and characters that need Python.
_ALPHABET = st.sampled_from(
    list("aZ09 -\t")
    + [
        "\u3000", "\uff21", "\uff76", "\uff9e", "\uff9f", "\u30ac", "\u6f22", "\u2460",
        "\u2010", "\u2011", "\uff0d", "\u00a0", "\u0301", "\u309b", "\u3099", "\u337b",
        "\x1c", "\u2003",
    ]
)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=_ALPHABET, max_size=8), min_size=1, max_size=30))
def test_column_clean_equals_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = dict(df.select("i", T.clean("v").alias("c")).collect())
    assert [got[i] for i in range(len(values))] == [T.clean_value(v) for v in values]


def test_clean_is_idempotent_on_stable_values():
    for raw, _ in CASES:
        once = T.clean_value(raw)
        assert T.clean_value(once) == once


def test_clean_strings_keeps_columns(spark):
    df = spark.createDataFrame([(" a ", 1, "Ｂ")], "x string, n int, y string")
    out = T.clean_strings(df)
    assert out.columns == ["x", "n", "y"]
    assert out.collect()[0] == ("a", 1, "B")


def test_longer_than_counts_utf16_units(spark):
    df = spark.createDataFrame([("a" * 255,), ("a" * 256,), ("𝄞" * 128,), ("𝄞" * 127,)], "v string")
    got = [r[0] for r in df.select(T.longer_than("v")).collect()]
    assert got == [False, True, True, False]


def test_trim_pattern_covers_white_space(spark):
    df = spark.createDataFrame([(ch + "x" + ch,) for ch in T.WHITE_SPACE], "v string")
    assert {r[0] for r in df.select(T.clean("v")).collect()} == {"x"}


def test_blank_cells_are_white_space_only():
    assert all(T.clean_value(ch * 3) is None for ch in T.WHITE_SPACE)
