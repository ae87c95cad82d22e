"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, decimals: int) -> Column:
    """Round to ``decimals`` places, ties to even, as ``rint(x * 10^d) / 10^d``.

    Spark's ``round`` rounds ties away from zero and ``bround`` works on the
    exact decimal expansion, so both differ from the usual binary rounding
    at values such as 0.0625 or 0.5015; this form does not.  Adding 0.0
    turns -0.0 into 0.0.
    """
    scale = float(10 ** decimals)
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def clamp(col: Column | str, lo: float = 0.0, hi: float = 1.0) -> Column:
    """``col`` held within [lo, hi]; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.greatest(F.lit(lo), F.least(F.lit(hi), c)))


def hash_order_key(seed: int | Column, id_col: str) -> Column:
    """Repeatable shuffle key: lowercase hex MD5 of ``'<seed>:<id>'``.

    Sorting by ``(key, id)`` gives an order that is independent of the
    partitioning and equal across engines, which makes seeded samples and
    k-means seeds reproducible.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    return F.md5(F.concat(seed_col.cast("string"), F.lit(":"), F.col(id_col).cast("string")))


def squared_distance(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Sum of squared differences, added left to right."""
    terms = [(a - b) * (a - b) for a, b in zip(left, right)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def euclidean(left: Sequence[Column], right: Sequence[Column]) -> Column:
    return F.sqrt(squared_distance(left, right))


# Characters Python's str.strip() treats as white space (Unicode White_Space
# plus the ASCII separators), used to trim user-typed search text.
WHITESPACE_CLASS = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a"
                    r"\u2028\u2029\u202f\u205f\u3000]")


def strip_whitespace(col: Column | str) -> Column:
    """Remove Unicode white space at both ends (``trim`` removes only spaces)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


# Separator between title and artist in display labels: two spaces, an em dash
# (U+2014), two spaces.
LABEL_SEPARATOR = "  —  "


def display_label(title: str, artist: str) -> Column:
    """``title — artist``; null when either side is null (``concat`` semantics)."""
    return F.concat(F.col(title), F.lit(LABEL_SEPARATOR), F.col(artist))


def utc_day(col: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
