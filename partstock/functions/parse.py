"""Lenient parsing of spreadsheet text into dates and numbers.

All rules work on already-cleaned text (see :mod:`partstock.functions.text`)
and turn anything they do not accept into NULL instead of failing, so one
bad cell never stops a load.  Everything is a built-in Spark expression and
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date cell: four-digit year, month and day of one or two digits separated
# by '-' or '/', the same separator twice, optionally a space and a time of
# day HH:mm:ss that is dropped.
DATE_PATTERN = (
    r"^([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})"
    r"( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"
)

# A plain number: optional sign, digits, optional fraction.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# A plain integer: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Exact decimal used to add up fractional quantities before truncating.
QTY_SCALE = 18
QTY_DECIMAL = f"decimal(38,{QTY_SCALE})"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date(col: Column | str) -> Column:
    """Date rule: ``yyyy-M-d`` or ``yyyy/M/d`` naming a real day, else NULL.

    The pattern fixes the shape (four-digit year, one or two digits for
    month and day, an optional time of day); Spark's strict date parser then
    rejects days that do not exist.  It reads every cell in one form, as a
    failed attempt costs more than the parsing.
    """
    c = _c(col)
    day = F.translate(F.substring_index(c, " ", 1), "/", "-")
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(day, "yyyy-M-d"))


def parse_number(col: Column | str) -> Column:
    """Number rule as a double: sign, digits and an optional fraction, else NULL."""
    c = _c(col)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_quantity(col: Column | str) -> Column:
    """Number rule as an exact decimal, for sums that are truncated afterwards.

    Digits beyond its scale are cut off, never rounded up.
    """
    c = _c(col)
    cut = F.when(F.length(c) > QTY_SCALE + 1, F.regexp_replace(c, rf"(\.[0-9]{{{QTY_SCALE}}})[0-9]+$", "$1")).otherwise(c)
    return F.when(c.rlike(NUMBER_PATTERN), cut.try_cast(QTY_DECIMAL))


def truncated(quantity: Column) -> Column:
    """An exact decimal cut to a whole number; NULL if it doesn't fit a 32-bit integer.

    A plain cast goes through a double, which may round up.
    """
    return F.when(quantity < 0, F.ceil(quantity)).otherwise(F.floor(quantity)).try_cast("int")


def parse_decimal(col: Column | str, kind: str) -> Column:
    """Number rule as a decimal type, rounded half away from zero; NULL if it doesn't fit."""
    c = _c(col)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast(kind))


def parse_int(col: Column | str) -> Column:
    """Integer rule: sign and digits that fit a 32-bit integer, else NULL."""
    c = _c(col)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_long_digits(col: Column | str) -> Column:
    """Digits only, read as a 64-bit integer; anything else is NULL."""
    c = _c(col)
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("bigint"))


def parse_price(col: Column | str) -> Column:
    """A yen price such as ``12800``, ``12,800`` or ``¥12,800`` as a 64-bit integer.

    One leading yen sign and every thousands comma are removed; what remains
    must pass the integer rule.
    """
    c = _c(col)
    bare = F.regexp_replace(F.regexp_replace(c, r"^¥", ""), ",", "")
    return F.when(bare.rlike(INTEGER_PATTERN), bare.try_cast("int")).cast("bigint")
