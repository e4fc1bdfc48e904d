"""Text cleaning expressions.  All are built-in Spark SQL functions, so they stay in
the JVM and inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesync import preset

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_chars(c: ColumnOrName, chars: str = preset.STRIP_CHARACTERS) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def trim(c: ColumnOrName) -> Column:
    """Remove surrounding Unicode white space (``trim`` only removes spaces).
    ``btrim`` over a literal character set needs no regular expression."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def blank_to_null(c: ColumnOrName) -> Column:
    """Exactly empty text becomes null; white space and every other value stay."""
    return F.nullif(_col(c), F.lit(""))


def title_case(c: ColumnOrName) -> Column:
    """Python-style title case: each run of letters (any script) starts upper case and
    continues lower case; any non-letter ends a run.  Unlike plain ``initcap`` it
    gives ``Check-Out``, ``O'Neil`` and ``3Rd``.

    ``initcap`` only starts a word after a space, so a space is first appended to
    every non-letter, ``initcap`` runs, and each non-letter then drops the space
    that follows it.  Every step is a code-generated built-in.
    """
    spaced = F.regexp_replace(_col(c), r"(\P{L})", "$1 ")
    return F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1")


def normalize_status(c: ColumnOrName) -> Column:
    """Trim, remove white space around hyphens, then title-case."""
    joined = F.regexp_replace(trim(c), r"(?U)\s*-\s*", "-")
    return title_case(joined)


def normalize_id(c: ColumnOrName) -> Column:
    """Identifier text: null or empty gives null; otherwise trimmed, and a trailing
    dot followed only by zeros is removed after an optional minus and digits.
    Leading zeros stay; text of spaces only gives empty text."""
    trimmed = trim(c)
    reduced = F.regexp_replace(trimmed, r"^(-?\d+)\.0+$", "$1")
    return F.when(_col(c).isNull() | (_col(c) == ""), F.lit(None).cast("string")).otherwise(reduced)
