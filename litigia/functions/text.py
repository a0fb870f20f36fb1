"""Column helpers shared by every operator.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never raise on dirty input under ANSI mode.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex flags that make \s, \w, \d and \b Unicode-aware and let "."
# match every character except a line feed.
UNICODE_FLAGS = "(?Ud)"


#: Every character with the Unicode property White_Space.
WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def _accented() -> dict[str, str]:
    """Latin letters with accents or cedillas and the ASCII letters under them."""
    letters = map(chr, (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)))
    parts = {letter: unicodedata.normalize("NFD", letter) for letter in letters}
    return {letter: part[0] for letter, part in parts.items() if len(part) > 1 and part[0].isascii()}


ACCENTED = _accented()


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove all leading and trailing Unicode whitespace (trim keeps tabs and no-break spaces)."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def without_accents(c: Column | str) -> Column:
    """Latin letters without their accents, whether written in one sign or with a combining one."""
    return F.translate(F.regexp_replace(col(c), r"\p{M}", ""), "".join(ACCENTED), "".join(ACCENTED.values()))


def compact(c: Column | str) -> Column:
    """A text for comparing names: upper case, without accents and any white space."""
    return F.upper(without_accents(F.regexp_replace(col(c), r"(?U)\s+", "")))


def digits(c: Column | str) -> Column:
    """Keep only the ASCII digits of a text."""
    return F.regexp_replace(col(c), "[^0-9]", "")


def zfill(c: Column | str, width: int) -> Column:
    """Left-pad with zeros to `width`, never truncating longer text; null stays null."""
    c = col(c)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def code_text(c: Column | str) -> Column:
    """An id or code as text; a number column gives its whole digits (111301.0 as 111301)."""
    c = col(c)
    whole = c.try_cast("decimal(38,0)").cast("string")
    return F.when(F.typeof(c) == "string", c.cast("string")).otherwise(whole)


def capital_text(capital: Column | str) -> Column:
    """Share capital as registry text; a number column is written with a decimal comma."""
    c = col(capital)
    number = F.translate(c.try_cast("decimal(38,2)").cast("string"), ".", ",")
    return F.when(F.typeof(c) == "string", c.cast("string")).otherwise(number)


def nullif_empty(c: Column | str) -> Column:
    c = col(c)
    return F.when(c != "", c)


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """100 * n / d rounded to 2 decimal places, halves away from zero, exactly.

    The rounding is done in integer arithmetic so that a share such as
    23 / 4000 = 0.575 % rounds to 0.58 whatever its binary representation.
    Null when the denominator is null or zero.
    """
    n = col(numerator).cast("long")
    d = col(denominator).cast("long")
    an, ad = F.abs(n), F.abs(d)
    num, den = an * 20000 + ad, ad * 2
    # exact integer division: num - num mod den is a multiple of den, divided as decimals
    hundredths = ((num - F.pmod(num, den)).cast("decimal(38,0)") / den.cast("decimal(38,0)")).cast("long")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double")).otherwise(
        (sign * hundredths) / F.lit(100.0)
    )


def contains_any(c: Column, needles: Iterable[str]) -> Column:
    """True when `c` contains any of the literal needles (null when `c` is null)."""
    out = None
    for needle in needles:
        term = c.contains(needle)
        out = term if out is None else (out | term)
    return out if out is not None else F.lit(False)


def first_match(pairs: Sequence[tuple[Column, Column | str]], default: Column | str | None) -> Column:
    """An ordered CASE WHEN chain: the first true condition gives its value."""
    expr = None
    for cond, value in pairs:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if default is None:
        return expr
    default = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(default) if expr is not None else default


def case_key(numero: Column | str) -> Column:
    """Normalized case number: digits left-padded to 20; null for null or digit-less numbers."""
    d = digits(numero)
    return F.when(d != "", zfill(d, 20))


def cnpj_root(cnpj: Column | str) -> Column:
    """Company root of a CNPJ: its digits, first 8, left-padded to 8; null stays null."""
    return F.lpad(F.substring(digits(cnpj), 1, 8), 8, "0")


def with_columns_once(df, columns: dict[str, Column]):
    """Add columns that are evaluated exactly once per row.

    The values are produced by a one-row generator, so the optimizer cannot
    substitute their expressions into a later filter (which would evaluate
    an expensive parse once in the filter and again in the projection).
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
