"""DuckDB SQL spellings of the cleaning and parsing rules.

The reference SQL of each query (the ``*_SQL`` constants beside the query
code) is written for DuckDB over the raw extracts registered as views under
their table names.  DuckDB has no NFKC function, so :func:`clean` spells
the compatibility folding out for the characters spreadsheet text carries:
full-width ASCII, the ideographic space, half-width katakana (voiced and
semi-voiced marks composed first), circled numbers and the hyphens.  The
folding table is built from Python's Unicode database, not typed by hand.
"""

from __future__ import annotations

import unicodedata

from partstock.functions.text import WHITE_SPACE

# Code point ranges whose compatibility forms the SQL folding covers.
_FOLD_RANGES = (
    (0x00A0, 0x00A0),
    (0x2011, 0x2011),
    (0x2460, 0x2473),
    (0x3000, 0x3000),
    (0xFF01, 0xFFEE),
)
_HALFWIDTH_KANA = range(0xFF66, 0xFF9E)
_SOUND_MARKS = ("ﾞ", "ﾟ")


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _fold_tables() -> tuple[list[tuple[str, str]], str, str, list[tuple[str, str]]]:
    pairs = []
    for base in _HALFWIDTH_KANA:
        for mark in _SOUND_MARKS:
            src = chr(base) + mark
            dst = unicodedata.normalize("NFKC", src)
            if len(dst) == 1:
                pairs.append((src, dst))
    src_chars, dst_chars, multi = [], [], []
    for lo, hi in _FOLD_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            out = unicodedata.normalize("NFKC", ch)
            if out == ch or unicodedata.category(ch) == "Cn":
                continue
            if len(out) == 1:
                src_chars.append(ch)
                dst_chars.append(out)
            else:
                multi.append((ch, out))
    return pairs, "".join(src_chars), "".join(dst_chars), multi


_PAIRS, _FROM, _TO, _MULTI = _fold_tables()
_WS_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITE_SPACE) + "]"


def clean(expr: str) -> str:
    """SQL for the cleaning rule: trim white space, fold compatibility forms, unify hyphens."""
    s = f"regexp_replace({expr}, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g')"
    for src, dst in _PAIRS:
        s = f"replace({s}, {_lit(src)}, {_lit(dst)})"
    s = f"translate({s}, {_lit(_FROM)}, {_lit(_TO)})"
    for src, dst in _MULTI:
        s = f"replace({s}, {_lit(src)}, {_lit(dst)})"
    s = f"replace(replace({s}, {_lit(chr(0x2010))}, '-'), {_lit(chr(0xFF0D))}, '-')"
    return f"nullif({s}, '')"


_TIME = "( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_DATE_DASH = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}" + _TIME
_DATE_SLASH = "[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}" + _TIME
_YMD = "^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})"


def date(expr: str) -> str:
    """SQL for the date rule over already-cleaned text."""
    iso = (
        f"regexp_extract({expr}, '{_YMD}', 1) || '-' || lpad(regexp_extract({expr}, '{_YMD}', 2), 2, '0')"
        f" || '-' || lpad(regexp_extract({expr}, '{_YMD}', 3), 2, '0')"
    )
    return (
        f"(CASE WHEN regexp_full_match({expr}, '{_DATE_DASH}') OR regexp_full_match({expr}, '{_DATE_SLASH}')"
        f" THEN try_cast({iso} AS DATE) END)"
    )


def integer(expr: str) -> str:
    """SQL for the integer rule: sign and digits fitting a 32-bit integer."""
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS INTEGER) END)"


def number(expr: str) -> str:
    """SQL for the number rule as a double."""
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN try_cast({expr} AS DOUBLE) END)"


def quantity(expr: str) -> str:
    """SQL for the number rule as an exact decimal."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+(\\.[0-9]+)?')"
        f" THEN try_cast({expr} AS DECIMAL(38,10)) END)"
    )


def decimal(expr: str, kind: str) -> str:
    """SQL for the number rule as a decimal type, rounded half away from zero."""
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN try_cast({expr} AS {kind}) END)"


def utf16_length(expr: str) -> str:
    """SQL for the length in UTF-16 code units."""
    return f"(length({expr}) + length(regexp_replace({expr}, '[^\\x{{10000}}-\\x{{10ffff}}]', '', 'g')))"


def too_long(columns: list[str], limit: int = 255) -> str:
    return "(" + " OR ".join(f"coalesce({utf16_length(c)} > {limit}, false)" for c in columns) + ")"


def bad_int(expr: str) -> str:
    return f"({expr} IS NOT NULL AND {integer(expr)} IS NULL)"


def bad_date(expr: str) -> str:
    return f"({expr} IS NOT NULL AND {date(expr)} IS NULL)"


def firm(status: str) -> str:
    return f"({status} IS NULL OR {status} NOT IN ('quotation', 'cancel', 'confirming', 'double cancel'))"
