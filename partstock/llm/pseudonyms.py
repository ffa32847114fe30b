"""Format-preserving pseudonyms for personal data in texts.

E-mail names, phone, card and identity numbers, network addresses, secret
tokens and dates are replaced by others of the same format.  The replacement
is a keyed Feistel permutation: one half of a value shifts the other, in
turns, so no two values share a pseudonym, equal values keep equal ones
across all documents, and nobody can go back without the key.

* Letters stay letters, digits digits, and everything else stays in place.
* Numbers that pass the card check digit pass it again.
* Dates are checked against the calendar and stay within their century;
  addresses keep four numbers from 0 to 255.  Invalid ones stay as they are.
* Slashed dates are read day first, and month first where that is invalid.
* Phone numbers without a country code are known by their area code in brackets
  or by how their digits are grouped; a bare run of digits is not taken for one.

NULL and empty texts stay as they are.  Texts with no digit and no ``@`` hold
nothing to replace and are passed on at once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partstock.llm.common import bind

ROUNDS = 8

#: What is looked for, in order of preference where matches start together.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "token": r"(?<![A-Za-z0-9])[0-9A-Fa-f]{32,64}(?![A-Za-z0-9])",
    "date": r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\d/-])",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    "number": r"(?<![\d-])(?:\d{3}-\d\d-\d{4}|\d(?:[ -]?\d){12,18})(?![\d-])",
    "national": r"(?<![\d+.-])(?:(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\(0\d{1,4}\) ?\d{2,8}(?:[ .-]?\d{2,8}){0,3}"
                r"|0(?=(?:[ ./-]?\d){8})\d{1,4}(?:[ ./-]\d{2,8}){1,4})(?!\d)",
}

DATE_FORMATS = {r"^\d{4}-": "yyyy-MM-dd", r"^\d{4}/": "yyyy/MM/dd", r"\.": "dd.MM.yyyy", r"^\d\d/": "dd/MM/yyyy"}


def noise(key: str, turn: Column, half: Column) -> Column:
    """64 hexadecimal digits that depend on the key, the turn and a half."""
    return F.sha2(F.concat_ws("|", F.lit(key), turn, half), 256)


def shifted(text: Column, by: Column, letters: int) -> Column:
    """Each letter and digit moved within its alphabet by the digits of ``by``."""

    def one(c: Column, i: Column) -> Column:
        step = F.conv(F.substring(by, i % 32 * 2 + 1, F.lit(2)), 16, 10).cast("int")
        moved = lambda first, size: F.char(F.pmod(F.ascii(c) - ord(first) + step, F.lit(size)) + ord(first))
        return (F.when(c.between("0", "9"), moved("0", 10)).when(c.between("a", "z"), moved("a", letters))
                .when(c.between("A", "Z"), moved("A", letters)).otherwise(c))

    return F.when(text == "", text).otherwise(F.array_join(F.transform(F.split(text, ""), one), ""))


def permuted_text(value: Column, key: str, letters: int = 26) -> Column:
    """A Feistel permutation of all texts of one format."""
    middle = F.floor(F.length(value) / 2).cast("int")
    halves = F.struct(F.substring(value, F.lit(1), middle).alias("a"), F.substring(value, middle + 1, F.length(value)).alias("b"))

    def turn(h: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, F.struct(shifted(h["a"], noise(key, i, h["b"]), letters).alias("a"), h["b"].alias("b"))).otherwise(
            F.struct(h["a"].alias("a"), shifted(h["b"], noise(key, i, h["a"]), letters).alias("b")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), halves, turn, lambda h: F.concat(h["a"], h["b"]))


def permuted_number(value: Column, key: str, rows: Column, columns: Column) -> Column:
    """A Feistel permutation of the numbers from 0 below ``rows * columns``."""
    halves = F.struct(F.floor(value / columns).cast("long").alias("a"), (value % columns).cast("long").alias("b"))

    def turn(h: Column, i: Column) -> Column:
        step = lambda half: F.conv(F.substring(noise(key, i, half.cast("string")), 1, 12), 16, 10).cast("long")
        return F.when(i % 2 == 0, F.struct(F.pmod(h["a"] + step(h["b"]), rows).cast("long").alias("a"), h["b"].alias("b"))).otherwise(
            F.struct(h["a"].alias("a"), F.pmod(h["b"] + step(h["a"]), columns).cast("long").alias("b")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), halves, turn, lambda h: h["a"] * columns + h["b"])


def check_sum(digits: Column) -> Column:
    """The card check sum of a digit string, modulo 10; 0 passes."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(doubled(c.cast("int"))))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d) % 10


def number(value: Column, key: str) -> Column:
    """Permutes all digits.  Numbers as long as a card's must pass its check, and
    get a fitting last digit; others of that length are no card numbers and stay."""
    bare = lambda v: F.regexp_replace(v, r"\D", "")
    most = F.substring(value, F.lit(1), F.length(value) - 1)
    card = bind(permuted_text(most, key), lambda m: F.concat(m, F.pmod(-check_sum(F.concat(bare(m), F.lit("0"))), F.lit(10)).cast("string")))
    return F.when(F.length(bare(value)) < 13, permuted_text(value, key)).when(check_sum(bare(value)) == 0, card).otherwise(value)


def date(value: Column, key: str) -> Column:
    """Permutes the days of the date's century, which are 4 * 9131 or 75 * 487."""

    def moved(day: Column) -> Column:
        century = F.floor(F.year(day) / 100).cast("int")
        first = F.make_date(century * 100, F.lit(1), F.lit(1))
        long = century % 4 == 0
        day_no = permuted_number(F.datediff(day, first), key, F.when(long, 75).otherwise(4), F.when(long, 487).otherwise(9131))
        return F.date_add(first, day_no.cast("int"))

    def moved_late(day: Column) -> Column:
        """Permutes the days after the 12th of a month, by moving on until one
        is met, so that no pseudonym can be read day first."""
        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), day, lambda d, i: F.when((i > 0) & (F.day(d) > 12), d).otherwise(moved(d)))

    def of_format(form: str, move: Callable[[Column], Column] = moved) -> Column:
        return bind(F.try_to_date(value, form), lambda d: F.when(d.isNotNull(), F.date_format(move(d), form)))

    found = reduce(lambda rest, f: F.when(value.rlike(f[0]), of_format(f[1])).otherwise(rest), DATE_FORMATS.items(), F.lit(None))
    return F.coalesce(found, F.when(value.rlike(r"^\d\d/"), of_format("MM/dd/yyyy", moved_late)), value)


def address(value: Column, key: str) -> Column:
    """Permutes the four-byte addresses."""
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    whole = lambda p: ((p[0] * 256 + p[1]) * 256 + p[2]) * 256 + p[3]
    dotted = lambda n: F.concat_ws(".", *[(F.shiftright(n, by) % 256).cast("string") for by in (24, 16, 8, 0)])
    side = F.lit(65536).cast("long")
    return bind(parts, lambda p: F.when(F.array_max(p) > 255, value).otherwise(
        bind(permuted_number(whole(p), key, side, side), dotted)))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match."""
    kind = lambda name: found.rlike(f"^(?:{PATTERNS[name]})$")
    at = F.instr(found, "@")
    country = F.regexp_extract(found, r"^\+\d{1,3}?(?=[ .(-]|\d{7,})", 0)
    after = lambda start: F.substring(found, start + 1, F.length(found))
    return (
        F.when(at > 0, F.concat(permuted_text(F.substring(found, F.lit(1), at - 1), key), after(at - 1)))
        .when(kind("token"), permuted_text(found, key, 6))
        .when(kind("date"), date(found, key))
        .when(kind("address"), address(found, key))
        .when(found.startswith("+"), F.concat(country, permuted_text(after(F.length(country)), key)))
        .otherwise(number(found, key)))


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with its texts' personal data replaced and ``n_replaced``."""
    pattern = "|".join(PATTERNS.values())
    whole = docs[text]
    # Texts are cut at their matches and joined again around the pseudonyms.
    joined = lambda found: F.struct(
        F.array_join(F.zip_with(
            F.split(whole, pattern, -1), F.transform(found, lambda m: pseudonym(m, key)),
            lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "").alias("text"),
        F.size(found).alias("n"))
    untouched = F.struct(whole.alias("text"), F.lit(0).alias("n"))
    changed = F.when(whole.rlike("[0-9@]"), bind(F.regexp_extract_all(whole, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, joined(found)).otherwise(untouched))).otherwise(untouched)
    kept = [docs[c] for c in docs.columns if c not in (text, "n_replaced")]
    return docs.select(*kept, changed.alias("_new")).select(
        *[F.col(f"`{c}`") if c != text else F.col("_new.text").alias(text) for c in docs.columns if c != "n_replaced"],
        F.col("_new.n").alias("n_replaced"))
