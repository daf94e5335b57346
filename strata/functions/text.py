"""String helpers that reproduce the warehouse's comparison rules.

The source database compares text case-insensitively and ignores trailing spaces
in ``=``, ``IN``, ``GROUP BY`` and ``DISTINCT``.  Spark's default binary
comparison does neither, so keys are compared on :func:`fold` and the original
spelling is kept for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rtrim_spaces(c: Column | str) -> Column:
    """Remove trailing U+0020 spaces only (tabs and other blanks stay)."""
    return F.rtrim(_col(c))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs stay)."""
    return F.trim(_col(c))


def fold(c: Column | str) -> Column:
    """Comparison form of a text value: upper case, trailing spaces removed."""
    return F.upper(F.rtrim(_col(c)))


def code(c: Column | str) -> Column:
    """Form in which coded values are matched: trimmed of spaces, upper case."""
    return F.upper(F.trim(_col(c)))


def has_leading_space(c: Column | str, trailing: bool = False) -> Column:
    """True when a value differs from its trimmed form with trailing spaces ignored.

    That is the warehouse's "unwanted spaces" test: only a leading space makes it
    fire, because the comparison itself ignores trailing spaces.  With
    ``trailing`` the comparison is exact, so trailing spaces fire too.  NULL
    gives NULL, which a filter treats as false.
    """
    c = _col(c)
    return (c != F.trim(c)) if trailing else (F.rtrim(c) != F.trim(c))


def text_length(c: Column | str) -> Column:
    """Length as the source database counts it: characters, trailing spaces skipped."""
    return F.length(F.rtrim(_col(c).cast("string")))


def starts_with_ci(c: Column | str, prefix: str) -> Column:
    """Case-insensitive prefix test (``LIKE 'prefix%'`` under a case-insensitive collation)."""
    return F.upper(F.substring(_col(c), 1, len(prefix))) == F.lit(prefix.upper())
