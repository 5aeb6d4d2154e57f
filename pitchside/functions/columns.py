"""Column expressions shared by every operator.

All helpers return ``Column`` objects built from Spark's own functions, so
they stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c: ColumnOrName, digits: int) -> Column:
    """Round half away from zero to ``digits`` places.

    Spark rounds doubles on their shortest decimal form, so ``rnd(1.005, 2)``
    is 1.01 as a reader expects. Adding 0.0 turns a negative zero into zero.
    """
    return F.round(col(c), digits).cast("double") + F.lit(0.0)


def mean_of_rounded(c: ColumnOrName, scale: int) -> Column:
    """Mean of values that were already rounded to ``scale`` places.

    Summing them as decimals makes the mean exact, so a later rounding of the
    mean never depends on the order in which partial sums were combined.
    """
    return F.avg(col(c).try_cast(f"decimal(20,{scale})"))


def plain_mean(c: ColumnOrName, scale: int) -> Column:
    """Unrounded mean, as a double, of values already rounded to ``scale``
    places: the exact decimal sum divided by the count."""
    c = col(c)
    return F.sum(c.try_cast(f"decimal(20,{scale})")).cast("double") / F.count(c)


def rnd_mean_of_rounded(c: ColumnOrName, scale: int, digits: int) -> Column:
    """``digits``-place rounding of :func:`mean_of_rounded`, as a double."""
    return (F.round(mean_of_rounded(c, scale), digits).cast("double")) + F.lit(0.0)


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Division that gives NULL on a zero or NULL divisor (never raises)."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def rnd_div(num: ColumnOrName, den: ColumnOrName, digits: int, num_scale: int = 6,
            den_scale: int = 6) -> Column:
    """``num ÷ den`` rounded half away from zero to ``digits`` places, in
    decimal arithmetic. Inputs are exact decimals with up to ``num_scale`` /
    ``den_scale`` places (such as already rounded xG), so a quotient that
    lies exactly on a tie is rounded as written rather than after a binary
    fraction moved it. NULL on a zero or NULL divisor."""
    n = col(num).try_cast(f"decimal(24,{num_scale})")
    d = col(den).try_cast(f"decimal(24,{den_scale})")
    q = F.try_divide(n, F.when(d != 0, d))
    return F.round(q, digits).cast("double") + F.lit(0.0)


def count_pct(num: ColumnOrName, den: ColumnOrName, digits: int = 1) -> Column:
    """``num / den × 100`` of two counts, rounded half away from zero to
    ``digits`` places in integer arithmetic, so a percentage that lies
    exactly on a tie is never pushed down by binary fractions. NULL when
    ``den`` is 0 or NULL."""
    n, d = col(num).cast("long"), col(den).cast("long")
    scale = 10 ** digits
    q = F.floor((n * F.lit(200 * scale) + d) / (d * F.lit(2)))
    return F.when(d > 0, q.cast("double") / F.lit(float(scale)))


def nan_to_null(c: ColumnOrName) -> Column:
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def finite(c: ColumnOrName) -> Column:
    """Whether a number is known: not NULL, NaN or infinite."""
    value = col(c).cast("double")
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))


@lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str]:
    """Characters that decompose to one base letter plus combining marks.

    Built by rule from the Unicode database: every code point whose canonical
    decomposition, without its marks, is a single other character.
    ``translate`` then applies the whole table in one pass.
    """
    src, dst = [], []
    for ch in map(chr, range(0x80, sys.maxunicode + 1)):
        if not unicodedata.decomposition(ch):
            continue
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.category(c).startswith("M"))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


@lru_cache(maxsize=1)
def _hangul_tables() -> list[tuple[str, str]]:
    """For each of the two or three letters of a Korean syllable, all
    syllables and that letter. Syllables without a third letter stand last in
    the third table, so that ``translate`` drops them."""
    parts = [(ch, unicodedata.normalize("NFD", ch)) for ch in map(chr, range(0xAC00, 0xD7A4))]
    parts.sort(key=lambda x: -len(x[1]))
    return [("".join(ch for ch, _ in parts), "".join(d[i] for _, d in parts if len(d) > i)) for i in range(3)]


def _split_hangul(c: Column) -> Column:
    def letters(ch: Column) -> Column:
        return F.when(ch.between("\uac00", "\ud7a3"),
                      F.concat(*(F.translate(ch, *table) for table in _hangul_tables()))).otherwise(ch)

    return F.when(c.rlike("[\uac00-\ud7a3]"), F.array_join(F.transform(F.split(c, ""), letters), "")).otherwise(c)


def fold_accents(c: ColumnOrName) -> Column:
    """Drop accents: map precomposed letters to their base letter and remove
    any combining mark left in the text (é to e, ñ to n). Korean syllables
    are taken apart into their letters, so both spellings give one key."""
    src, dst = _fold_table()
    return _split_hangul(F.regexp_replace(F.translate(col(c), src, dst), r"\p{M}+", ""))


def strip_space(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space of any kind, tabs included."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def fold_name(c: ColumnOrName) -> Column:
    """The name key before alias lookup: accent fold, strip, lower case."""
    return F.lower(strip_space(fold_accents(c)))


def text_to_int(c: ColumnOrName) -> Column:
    """Text such as ``45``, `` 45.0 `` or ``1e2`` to a whole number; anything that
    does not read as a whole number (``start``, ``--``, empty, ``45.5``,
    ``45d``) is NULL, as is one beyond 64 bits."""
    text = col(c).cast("string")
    digits = F.regexp_extract(text, r"^\s*([+-]?\d+)(?:\.0*)?\s*$", 1)
    # Other spellings go through a double, which also reads what is no decimal number, such as 45d.
    other = F.regexp_extract(text, r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$", 1).try_cast("double")
    return (F.when(digits != "", digits.try_cast("bigint"))
            .when((other == F.floor(other)) & (F.abs(other) < 2.0 ** 63), other.try_cast("bigint")))
