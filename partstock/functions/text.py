"""Text cleaning for spreadsheet cells.

Cells typed by hand carry padding, full-width letters and digits, half-width
katakana and several look-alike hyphens.  ``clean`` turns each spelling of a
value into one canonical form so that keys typed differently still match:

1. strip leading and trailing white space (the Unicode White_Space set plus
   the information separators U+001C..U+001F),
2. apply Unicode NFKC (full-width ``Ａ１`` becomes ``A1``, ``ｶﾞ`` becomes ``ガ``),
3. map the hyphens U+2010 and U+FF0D to ``-``,

and an empty result becomes NULL.  Spark has no NFKC function, so the work
runs in an Arrow UDF: trimming, the ASCII test and the NULL handling are
vectorised Arrow kernels over the whole batch, and only the non-ASCII
values, the ones NFKC can change, go through Python's Unicode database.
"""

from __future__ import annotations

import unicodedata

import sys

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters stripped from both ends: Unicode White_Space plus U+001C..U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Hyphens that NFKC leaves alone but that mean '-' in part numbers.
_HYPHENS = str.maketrans({"\u2010": "-", "\uff0d": "-"})


def clean_value(value: str | None) -> str | None:
    """Clean one cell value; the scalar twin of :func:`clean`."""
    if value is None:
        return None
    stripped = value.strip(WHITE_SPACE)
    if stripped.isascii():
        return stripped or None
    out = unicodedata.normalize("NFKC", stripped).translate(_HYPHENS)
    return out or None


# Ship this module's code with the UDF, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def clean_array(values: pa.Array) -> pa.Array:
    """Clean an Arrow string array; the vectorised twin of :func:`clean_value`."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    trimmed = pc.utf8_trim(values.cast(pa.string()), characters=WHITE_SPACE)
    non_ascii = pc.invert(pc.fill_null(pc.string_is_ascii(trimmed), True))
    if pc.any(non_ascii).as_py():
        todo = pc.filter(trimmed, non_ascii).to_pylist()
        fixed = pa.array([unicodedata.normalize("NFKC", v).translate(_HYPHENS) for v in todo], pa.string())
        trimmed = pc.replace_with_mask(trimmed, non_ascii, fixed)
    return pc.if_else(pc.equal(trimmed, ""), pa.scalar(None, pa.string()), trimmed)


@F.arrow_udf(StringType())
def _clean_batch(values: pa.Array) -> pa.Array:
    return clean_array(values)


def clean(col: Column | str) -> Column:
    """Column expression applying the cleaning rule to a string column."""
    return _clean_batch(F.col(col) if isinstance(col, str) else col)


def clean_strings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Clean every string column (or the listed ones), keeping names and order."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)
    }
    return df.select(
        *[clean(c).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def utf16_length(col: Column | str) -> Column:
    """Length in UTF-16 code units, the unit of NVARCHAR limits."""
    c = F.col(col) if isinstance(col, str) else col
    return F.octet_length(F.encode(c, "UTF-16LE")) / 2


def longer_than(col: Column | str, limit: int = 255) -> Column:
    """True when a value exceeds ``limit`` UTF-16 code units.

    A UTF-16 length is at most twice the code-point length, so the costly
    re-encoding only runs for values that could possibly be too long.
    """
    c = F.col(col) if isinstance(col, str) else col
    n = F.length(c)
    return F.coalesce(
        (n > limit) | ((n > limit // 2) & (utf16_length(c) > limit)), F.lit(False)
    )


def any_longer_than(columns: list[str], limit: int = 255) -> Column:
    """True when any of the columns holds a value over ``limit`` UTF-16 units.

    A cheap guard on the longest code-point length decides almost every row;
    only rows with a value of more than ``limit // 2`` code points get the
    exact per-value check.
    """
    cols = [F.col(c) for c in columns]
    longest = F.greatest(*[F.coalesce(F.length(c), F.lit(0)) for c in cols]) if len(cols) > 1 else F.coalesce(
        F.length(cols[0]), F.lit(0)
    )
    exact = F.exists(F.array(*cols), lambda v: F.coalesce(utf16_length(v) > limit, F.lit(False)))
    return F.when(longest > limit, F.lit(True)).when(longest > limit // 2, exact).otherwise(F.lit(False))
